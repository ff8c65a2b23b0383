from pathlib import Path

import pytest

from folkscope.sources import catalogue
from folkscope.sources.append_log import AppendLog
from folkscope.sources.catalogue import FULL_FILE_WEIGHT, MERGE_AT, Manifest
from tests.frames import collect_sorted_rows


@pytest.fixture
def log(spark, output):
    return AppendLog(spark, output.path("events"), "id bigint", ["id"])


def make_single_partition_df(spark, *bounds: int):
    return spark.range(*bounds, 1, 1)


def killed(*_):
    raise RuntimeError("killed by the test")


def test_compaction_bounds_file_count_after_many_batches(spark, log, output):
    for batch_id in range(100):
        log.append(
            make_single_partition_df(spark, batch_id, batch_id + 1), "run", batch_id
        )
    expected = [(n,) for n in range(100)]
    assert len(log.read().inputFiles()) <= MERGE_AT
    assert collect_sorted_rows(spark.read.parquet(log.path), "id") == expected
    for file in log.superseded():
        Path(file).unlink()
    assert (
        len(list(Path(log.path).rglob("*.parquet"))) <= MERGE_AT
        and collect_sorted_rows(output.read("events")) == expected
    )


def test_compaction_has_bounded_write_amplification():
    files = {}
    batch_bytes = 30_000
    n_batches = 20_000
    rewritten_bytes = 0
    for batch_id in range(n_batches):
        if compacted_bytes := sum(
            files.pop(name) for name in Manifest(files=files).crowded()
        ):
            files[f"merged-{batch_id}"], rewritten_bytes = (
                compacted_bytes,
                rewritten_bytes + compacted_bytes,
            )
        files[f"batch-{batch_id}"] = batch_bytes
        assert (
            sum(size < FULL_FILE_WEIGHT / 2 for size in files.values()) <= 4 * MERGE_AT
        )
    assert rewritten_bytes <= 4 * n_batches * batch_bytes


@pytest.mark.parametrize("batches_before", [1, 3])
def test_replay_is_idempotent_after_crash_before_append_or_compaction_commit(
    spark, log, monkeypatch, batches_before
):
    monkeypatch.setattr(catalogue, "MERGE_AT", 3)
    for batch_id in range(batches_before):
        log.append(
            make_single_partition_df(spark, batch_id, batch_id + 1), "run", batch_id
        )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="killed"
    ):
        patch.setattr(catalogue, "write_file", killed)
        log.append(
            make_single_partition_df(spark, batches_before, 9), "run", batches_before
        )
    assert log.read().count() == batches_before
    for _ in range(3):
        log.append(
            make_single_partition_df(spark, batches_before, 9), "run", batches_before
        )
        assert collect_sorted_rows(log.read()) == [(n,) for n in range(9)]


def test_new_run_does_not_duplicate_uncommitted_batch_visible_to_consumers(spark, log):
    log.append(make_single_partition_df(spark, 0, 2), "first", 0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="killed"
    ):
        patch.setattr(catalogue, "write_file", killed)
        log.append(make_single_partition_df(spark, 2, 4), "first", 1)
    log.append(make_single_partition_df(spark, 0, 5), "second", 0)
    assert (
        collect_sorted_rows(log.read())
        == collect_sorted_rows(spark.read.parquet(log.path), "id")
        == [(n,) for n in range(5)]
    )


def test_rejects_stale_checkpoint_superseded_by_another_run(spark, log):
    log.append(make_single_partition_df(spark, 0, 1), "first", 0)
    log.append(make_single_partition_df(spark, 0, 2), "second", 0)
    with pytest.raises(RuntimeError, match="Another run"):
        log.append(make_single_partition_df(spark, 1, 2), "first", 1)
