from dataclasses import dataclass, field
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from folkscope.operators.sentiment import CLASSES, Scorer, WordWeights
from folkscope.plans import members, members_sql, review_feed_sql
from folkscope.sources import change_table, versions
from folkscope.sources.append_log import AppendLog
from folkscope.sources.change_table import MergeOnReadTable, make_sum_reducer
from folkscope.sources.image_archive import FILE_SCHEMA, ImageArchive
from folkscope.sources.stores import ProfileStore, ScoreStore
from folkscope.sources.tables import Tables
from tests.compare import assert_matches_sql
from tests.frames import make_df, collect_sorted_rows


def shuffled_batches(df, *keys: str) -> list:
    """Split ``df`` into three batches by key hash and return them out of order, with one batch repeated."""
    return [
        df.filter(F.pmod(F.hash(*keys), F.lit(3)) == bucket) for bucket in (2, 0, 2, 1)
    ]


def test_profile_upsert_is_independent_of_batch_order(spark, made_up_tables, output):
    store = ProfileStore(spark, output.path("profiles"))
    for batch_df in shuffled_batches(
        Tables(spark, made_up_tables).read("member_pages"), "fetch_id"
    ):
        store.upsert(batch_df)
    assert_matches_sql(store.read(), members_sql.CURRENT_PROFILES_SQL, made_up_tables)


@dataclass
class SpyModel:
    model: WordWeights
    sentences_seen: list[int] = field(default_factory=list)

    def logits(self, sentences_df, keys):
        self.sentences_seen.append(sentences_df.count())
        return self.model.logits(sentences_df, keys)


def test_stored_revisions_are_not_rescored(spark, made_up_tables, output):
    tables = Tables(spark, made_up_tables)
    model = SpyModel(WordWeights(tables.read("word_weights")))
    store = ScoreStore(spark, output.path("scores"), Scorer(model, CLASSES))
    for batch_df in shuffled_batches(
        tables.read("review_feed"), "review_id", "revision"
    ):
        store.upsert(batch_df)
    assert_matches_sql(store.read(), review_feed_sql.CURRENT_SCORES, made_up_tables)
    assert [count > 0 for count in model.sentences_seen] == [True, True, False, True]


def test_rerun_overwrites_dataset_and_failed_write_keeps_previous_version(
    spark, output
):
    output.write("numbers", spark.range(5))
    output.write("numbers", spark.range(2))
    with pytest.raises(SparkRuntimeException, match="lost midway"):
        output.write(
            "numbers",
            spark.range(3).select(
                F.raise_error("lost midway").cast("long").alias("id")
            ),
        )
    assert collect_sorted_rows(output.read("numbers")) == [(0,), (1,)]


@pytest.fixture
def counters(spark, output, monkeypatch):
    """Return a merge-on-read table with file sizes mocked so that a snapshot is as large as three deltas."""
    monkeypatch.setattr(change_table, "VERSION_BYTES", 0)
    monkeypatch.setattr(
        change_table,
        "folder_bytes",
        lambda _, version: 3 if ".snapshot." in version else 1,
    )
    return MergeOnReadTable(
        spark,
        output.path("counters"),
        "key string, n bigint",
        make_sum_reducer(["key"]),
    )


def test_deltas_are_compacted_into_snapshot(spark, counters):
    assert collect_sorted_rows(counters.read()) == []
    for change in [("a", 1), ("b", 2), ("a", -1), ("b", 3), ("c", 1)]:
        counters.merge(make_df(spark, counters.schema, [change]))
    assert collect_sorted_rows(counters.read()) == [("b", 5), ("c", 1)]
    assert collect_sorted_rows(
        counters.read(matching=make_df(spark, "key string", [("b",), ("b",)]))
    ) == [("b", 5)]
    active_versions = {
        tuple(Path(file).parent.name.split(".")[:2])
        for file in counters.read().inputFiles()
    }
    assert active_versions == {("v000000005", "snapshot"), ("v000000006", "delta")}


def test_merge_is_atomic_and_idempotent(spark, counters):
    increment_df = make_df(spark, counters.schema, [("a", 1)])
    counters.merge(increment_df, "first")
    with pytest.raises(SparkRuntimeException, match="lost midway"):
        counters.merge(
            increment_df.repartition(1).withColumn(
                "n", F.raise_error("lost midway").cast("long")
            ),
            "second",
        )
    assert collect_sorted_rows(counters.read()) == [("a", 1)]
    for _ in range(2):
        counters.merge(increment_df, "second")
    assert collect_sorted_rows(counters.read()) == [("a", 2)]


def test_log_deduplicates_across_replayed_batches_and_new_runs(spark, output):
    log = AppendLog(spark, output.path("events"), "id bigint", ["id"])
    for id_range, run_id, batch_id in [
        ((0, 2), "first", 0),
        ((2, 3), "first", 1),
        ((2, 5), "first", 1),
        ((0, 6), "second", 0),
    ]:
        log.append(spark.range(*id_range), run_id, batch_id)
    assert collect_sorted_rows(log.read()) == [(n,) for n in range(6)]


def simulate_uncommitted_write(df, output_dir: str) -> None:
    """Write the files left behind when an application is killed between task commit and job commit."""
    df.write.parquet(f"{output_dir}/_temporary/0/task_202406010000_0001_m_000000")


def test_log_ignores_uncommitted_files(spark, output):
    log = AppendLog(spark, output.path("events"), "id bigint", ["id"])
    simulate_uncommitted_write(spark.range(2), f"{log.path}/run=first/batch=0")
    log.append(spark.range(3), "first", 0)
    assert collect_sorted_rows(log.read()) == [(0,), (1,), (2,)]


def test_archive_ignores_uncommitted_files(spark, output):
    archive = ImageArchive(spark, output.path("files"))
    rows = [
        {
            "owner_id": 1,
            "album_id": 1,
            "file_name": f"{n}.jpg",
            "fetch_id": n,
            "content": b"x",
        }
        for n in (1, 2)
    ]
    files_df = make_df(spark, FILE_SCHEMA, rows)
    fetches_df = files_df.select("fetch_id", "content")
    archive.add(files_df.filter("fetch_id = 1").drop("content"), fetches_df)
    simulate_uncommitted_write(
        files_df.filter("fetch_id = 2"), versions.current(spark, archive.path)
    )
    archive.add(files_df.drop("content"), fetches_df)
    assert collect_sorted_rows(archive.read(), "file_name") == [("1.jpg",), ("2.jpg",)]


def test_loads_json_lines_and_quarantines_invalid_items(spark, tmp_path, output):
    # Synthetic responses; the "extra" field is not in the declared schema.
    (tmp_path / "member_pages.json").write_text(
        '{"fetch_id": 1, "group_id": "g", "page_offset": 1000, "items": [null, {"sex": 1}, {"id": 5, "extra": 1}]}\n'
        + '{"fetch_id": 2, "group_id": "g", "page_offset": 1000}\n' * 2
    )
    assert collect_sorted_rows(
        members.load_members(spark, str(tmp_path), output.folder)
    ) == [("g", 1002, 5, None, None, None)]
    assert collect_sorted_rows(output.read("failed_pages"), "fetch_id") == [(2,)]
    assert collect_sorted_rows(output.read("items_without_id"), "pos", "sex") == [
        (1000, None),
        (1001, 1),
    ]


def test_malformed_json_fails_the_job(spark, tmp_path):
    # Synthetic response, intentionally truncated.
    (tmp_path / "friend_lists.json").write_text(
        '{"fetch_id": 1, "user_id": 2, "items": [3, '
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        Tables(spark, str(tmp_path)).read("friend_lists").collect()
