"""Community comparison jobs, for requested pairs and across all communities.

When ``store`` is set, a job reads the members that :func:`store_members` wrote to that directory instead of raw pages.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from folkscope.operators import audience, reach, responses, similarity
from folkscope.operators.overlap import CohortReports, Overlaps
from folkscope.plans import DEFAULT_AS_OF
from folkscope.sources.member_store import MemberStore
from folkscope.sources.output import Output
from folkscope.sources.tables import Tables
from folkscope.workspace import releases_stages


def load_requested_overlaps(
    spark: SparkSession, source: str, profiles: bool = False, store: str | None = None
) -> Overlaps:
    """Load the overlaps for the community pairs in the ``run_requests`` table."""
    tables = Tables(spark, source)
    if store:
        return _get_member_store(Output(spark, store)).overlaps(
            tables.read("run_requests")
        )
    return Overlaps(tables.read("run_requests"), tables.read("member_pages"), profiles)


def _get_member_store(output: Output) -> MemberStore:
    return MemberStore(output.spark, output.path("member_store"))


def _cohorts(
    spark: SparkSession, source: str, as_of: date, store: str | None = None
) -> CohortReports:
    return CohortReports(
        load_requested_overlaps(spark, source, profiles=True, store=store), as_of
    )


def _memberships(spark: SparkSession, source: str) -> DataFrame:
    return responses.memberships(Tables(spark, source).read("member_pages"))


@releases_stages
def audience_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Build a demographic report for each request's two communities and their overlap.

    Writes and returns ``report``. Also writes the chart datasets ``sex_split``, ``age_histogram`` and
    ``city_shares``.
    """
    return Output.at(spark, output).write_all(
        _cohorts(spark, source, as_of, store).all_tables()
    )["report"]


def cohort_sex_split(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full sex distribution for each request's two communities and their overlap."""
    return _cohorts(spark, source, DEFAULT_AS_OF).table(audience.sex_distribution)


def cohort_age_histogram(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute an age histogram by sex for each request's two communities and their overlap."""
    return _cohorts(spark, source, as_of).table(audience.age_histogram)


def cohort_city_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shares of the top five cities and the remainder for each request's communities and overlap."""
    return _cohorts(spark, source, DEFAULT_AS_OF).table(audience.city_shares)


def audience_overlap(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the members common to each request's two communities, with profile fields from the first."""
    return load_requested_overlaps(spark, source, profiles=True, store=store).pairings()


def store_members(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write all members to the bucketed ``member_store`` for shuffle-free joins, and return community sizes."""
    store = _get_member_store(Output.at(spark, output))
    store.write(Tables(spark, source).read("member_pages"), buckets)
    return store.sizes().withColumnRenamed("load", "people")


def stored_audience_overlap(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the member store for later comparisons, then compute each request's overlap from it."""
    output_dir = Output.at(spark, output).folder
    store_members(spark, source, output_dir)
    return audience_overlap(spark, source, store=output_dir)


def overlap_top_cities(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the most frequent cities in each overlap."""
    return load_requested_overlaps(
        spark, source, profiles=True, store=store
    ).top_cities()


def overlap_top_ages(
    spark: SparkSession,
    source: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Return the most frequent ages in each overlap, with their counts."""
    return load_requested_overlaps(spark, source, profiles=True, store=store).top_ages(
        as_of
    )


def overlap_city_lift(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute each city's lift: its share of the overlap relative to its share of the first community."""
    return load_requested_overlaps(
        spark, source, profiles=True, store=store
    ).city_lift()


def overlap_size_approx(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a compact sketch per community to ``sketches``, and estimate overlap sizes from the sketches alone."""
    tables = Tables(spark, source)
    sketches = reach.build_community_sketches(
        responses.members(tables.read("member_pages"))
    )
    return reach.estimate_overlaps(
        tables.read("run_requests"),
        Output.at(spark, output).write("sketches", sketches),
    )


def audience_reach_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct member count across all communities, per city and overall."""
    return reach.estimate_reach_by_city(
        responses.members(Tables(spark, source).read("member_pages"))
    )


def audience_cover_greedy(
    spark: SparkSession, source: str, picks: int = 10
) -> DataFrame:
    """Select communities by greedy maximum coverage of distinct members."""
    return reach.greedy_max_coverage(_memberships(spark, source), picks)


def community_neighbors(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return each community's ``k`` nearest neighbors by shared member count."""
    return similarity.find_nearest_communities(_memberships(spark, source), k)


def similar_communities_approx(
    spark: SparkSession, source: str, threshold: float = 0.5
) -> DataFrame:
    """Find near-duplicate communities by the Jaccard similarity of their member sets."""
    return similarity.find_near_duplicate_communities(
        _memberships(spark, source), threshold
    )
