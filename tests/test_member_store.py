import pytest

from folkscope.operators import overlap
from folkscope.operators.overlap import Overlaps
from folkscope.plans import communities, communities_sql
from folkscope.sources.member_store import MemberStore
from folkscope.sources.tables import Tables
from tests.compare import assert_matches_sql
from tests.frames import make_df, count_jobs, collect_sorted_rows, measure_shuffle_bytes

REPORTS = {
    communities.audience_report: communities_sql.AUDIENCE_REPORT_SQL,
    communities.overlap_top_cities: communities_sql.OVERLAP_TOP_CITIES_SQL,
    communities.overlap_city_lift: communities_sql.CITY_LIFT_SQL,
}


def test_reports_from_store_match_reports_from_raw_pages(spark, made_up_tables, output):
    communities.store_members(spark, made_up_tables, output.folder, buckets=3)
    for job, sql in REPORTS.items():
        assert_matches_sql(
            job(spark, made_up_tables, store=output.folder), sql, made_up_tables
        )


def test_overlap_is_correct_when_requests_exceed_broadcast_threshold(
    spark, made_up_tables, output, monkeypatch
):
    monkeypatch.setattr(overlap, "BROADCAST_REQUESTS", 1)
    result_df = communities.stored_audience_overlap(
        spark, made_up_tables, output.folder
    )
    assert_matches_sql(result_df, communities_sql.OVERLAP_MEMBERS_SQL, made_up_tables)


def test_stored_overlap_avoids_shuffling_members_and_runs_few_jobs(
    spark, configure, medium_tables, output
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    requests_df, pages_df = map(
        Tables(spark, medium_tables).read, ("run_requests", "member_pages")
    )
    store = MemberStore(spark, output.path("members"))
    store.write(pages_df)

    def measure_cost(build_overlaps) -> tuple[int, int]:
        job_counts = []
        return (
            measure_shuffle_bytes(
                spark,
                lambda: job_counts.append(
                    count_jobs(spark, lambda: build_overlaps().pairings().collect())
                ),
            ),
            *job_counts,
        )

    (stored_bytes, stored_jobs), (page_bytes, page_jobs) = map(
        measure_cost,
        (
            lambda: store.overlaps(requests_df),
            lambda: Overlaps(requests_df, pages_df, profiles=True),
        ),
    )
    assert stored_bytes < page_bytes / 20 and stored_jobs <= 12 < page_jobs / 2


def test_new_crawl_overwrites_store_and_leaves_no_catalog_table(spark, tmp_path):
    store = MemberStore(spark, str(tmp_path / "it's a store"))
    with pytest.raises(FileNotFoundError):
        store.memberships()
    for user_ids in ([1, 2], [2, 3, 3], []):
        page = {
            "fetch_id": 1,
            "group_id": "a",
            "page_offset": 0,
            "items": [{"id": n} for n in user_ids],
        }
        store.write(make_df(spark, "member_pages", [page]), buckets=2)
        assert collect_sorted_rows(store.memberships(), "id", "copies") == sorted(
            {(n, user_ids.count(n)) for n in user_ids}
        )
    assert spark.sql("SHOW TABLES LIKE 'folkscope*'").collect() == []
