from pathlib import Path

import pytest

from folkscope.workspace import (
    compute_with_cleanup,
    drop_staged_table,
    get_shared_dir,
    stage,
    temporary_stages,
)
from tests.frames import collect_sorted_rows


def test_drops_intermediate_tables_and_keeps_result_until_context_exit(spark):
    def list_staged_paths() -> set[Path]:
        return set(Path(get_shared_dir(spark)).glob("stage-*"))

    staged_before = list_staged_paths()
    with temporary_stages(spark):
        result_df = compute_with_cleanup(
            spark, lambda: stage(stage(spark.range(3)).filter("id > 1"))
        )
        assert len(list_staged_paths() - staged_before) == 1 and collect_sorted_rows(
            result_df
        ) == [(2,)]
    assert list_staged_paths() == staged_before


def test_drop_staged_table_rejects_external_table(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "mine"))
    external_df = spark.read.parquet(str(tmp_path / "mine"))
    with pytest.raises(KeyError):
        drop_staged_table(external_df)
    assert collect_sorted_rows(external_df) == [(0,)]
