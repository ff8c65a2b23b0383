"""Tests for the CLI and the staging storage used by jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from folkscope import cli, workspace
from folkscope.plans.graphs import friend_graph_build
from folkscope.session import run_concurrently
from tests.frames import collect_sorted_rows


def test_cli_options_are_derived_from_job_parameters(
    spark, made_up_tables, tmp_path, capsys
):
    output_path = str(tmp_path / "result")
    options = [
        "--as-of",
        "2001-01-01",
        "--sex",
        "2",
        "--no-known-city",
        "--keep",
        "sex_label",
        "age",
    ]
    cli.main(
        [
            "member_segment",
            made_up_tables,
            *options,
            "--save",
            output_path,
            "--show",
            "1",
        ]
    )
    assert ("Male", 1) in collect_sorted_rows(spark.read.parquet(output_path))
    assert "sex_label" in capsys.readouterr().out


def test_every_job_has_help(capsys):
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
    assert "--reuse-edges" in capsys.readouterr().out


def test_staging_uses_shared_dir_and_cleans_up_only_temporary_stages(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    retained_df = workspace.stage(spark.range(3))
    with workspace.temporary_stages(spark):
        run_concurrently(
            spark,
            lambda: workspace.stage(retained_df),
            lambda: workspace.stage(retained_df),
        )
        assert len(list(tmp_path.iterdir())) == 3
    assert [folder.name for folder in tmp_path.iterdir()] == [
        Path(retained_df.inputFiles()[0]).parent.name
    ]


def test_job_cleans_up_staging_dirs_after_saving_result(spark, made_up_tables, output):
    stage_glob = f"{workspace.get_shared_dir(spark)}/stage-*"
    paths_before = workspace.find_paths(spark, stage_glob)
    nodes_df = friend_graph_build(spark, made_up_tables, output.folder)
    assert (
        workspace.find_paths(spark, stage_glob) == paths_before and nodes_df.count() > 0
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
