"""Jobs that build member tables and per-community demographic reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.functions.profiles import FEMALE
from folkscope.operators import audience, churn, responses
from folkscope.plans import DEFAULT_AS_OF
from folkscope.sources.output import Output
from folkscope.sources.stores import ProfileStore
from folkscope.sources.tables import Tables
from folkscope.workspace import releases_stages, stage

COMMUNITY_KEYS = ["group_id"]


def _members(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    return audience.add_demographics(
        responses.members(Tables(spark, source).read("member_pages")), as_of
    )


@releases_stages
def load_members(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten member pages into ``members``, quarantining bad records in ``failed_pages`` and ``items_without_id``."""
    pages = stage(Tables(spark, source).read("member_pages"))
    datasets = {
        "members": responses.members(pages),
        "failed_pages": responses.failed_pages(pages),
        "items_without_id": responses.extract_member_items(pages).filter(
            F.col("id").isNull()
        ),
    }
    return Output.at(spark, output).write_all(datasets)["members"]


def merge_profiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert a batch of member pages into ``profiles``, which holds the latest profile for each user."""
    store = ProfileStore(spark, Output.at(spark, output).path("profiles"))
    store.upsert(Tables(spark, source).read("member_pages"))
    return store.read()


@releases_stages
def audience_churn(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compare each community's first and latest crawls, writing ``churn`` and the membership changes in ``moves``."""
    pages = stage(
        churn.first_and_last_pages(Tables(spark, source).read("member_pages"))
    )
    flags = stage(churn.membership_flags(pages))
    datasets = {
        "churn": churn.summarize_churn(pages, flags),
        "moves": churn.membership_changes(flags),
    }
    return Output.at(spark, output).write_all(datasets)["churn"]


def member_enrich(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Enrich each member with a flattened city name, an age and a sex label."""
    return _members(spark, source, as_of).select(
        "group_id", "pos", "id", "city_name", "age", "sex_label"
    )


def member_segment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    sex: int | None = FEMALE,
    known_city: bool = True,
    known_age: bool = True,
    keep: Sequence[str] = ("group_id", "pos", "id", "city_name", "age"),
) -> DataFrame:
    """Export a target ``segment`` of each community, by default women whose city and age are known."""
    segment = audience.filter_segment(
        _members(spark, source, as_of), sex, known_city, known_age
    )
    return Output.at(spark, output).write(
        "segment", audience.project_columns(segment, keep)
    )


def members_head(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the ``rows`` members with the highest ids in each community."""
    top_members = audience.head(_members(spark, source), COMMUNITY_KEYS, rows)
    return top_members.select("group_id", "place", "id", "sex", "bdate", "city_title")


def top_cities(spark: SparkSession, source: str) -> DataFrame:
    """Return the most frequent cities in each community."""
    return audience.top_values(_members(spark, source), COMMUNITY_KEYS, "city_name")


def top_ages(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the most frequent ages in each community."""
    return audience.top_values(_members(spark, source, as_of), COMMUNITY_KEYS, "age")


def audience_value_counts(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each community's members by city and by age."""
    return audience.frequency_tables(_members(spark, source, as_of), COMMUNITY_KEYS)


def sex_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute each community's size and its shares of women and of all other members."""
    return audience.sex_share(_members(spark, source), COMMUNITY_KEYS)


def sex_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute each community's sex distribution, with unspecified sex as a separate category."""
    return audience.sex_distribution(_members(spark, source), COMMUNITY_KEYS)


def age_histogram(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute an age histogram for each community and sex."""
    return audience.age_histogram(_members(spark, source, as_of), COMMUNITY_KEYS)


def city_share_other(spark: SparkSession, source: str) -> DataFrame:
    """Compute the member shares of each community's top five cities and the remainder."""
    return audience.city_shares(_members(spark, source), COMMUNITY_KEYS)
