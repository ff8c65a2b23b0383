"""Audience demographics: size and breakdowns by sex, age and city.

Reports take the output of :func:`add_demographics` and the grouping columns ``by`` that identify an audience.
An optional ``n`` column gives the number of members each row represents. Every report aggregates first, so
its windows and collected lists process one row per value rather than one per member.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folkscope.functions.numeric import percent, integer_divide
from folkscope.functions.profiles import (
    FEMALE,
    UNKNOWN_AGE,
    UNKNOWN_CITY,
    age_on,
    city_name,
    sex_label,
)
from folkscope.operators.ranking import top_k_per_group

UNKNOWN_VALUES = {"city_name": UNKNOWN_CITY, "age": UNKNOWN_AGE}

# Top-k list length, number of cities in the city shares, label for the remaining cities, and age histogram bin count.
NUM_TOP_VALUES = 6
NUM_SHARE_CITIES = 5
OTHER_CITIES = "Other"
AGE_BINS = 25


def add_demographics(members: DataFrame, as_of: date) -> DataFrame:
    """Add ``city_name``, ``age`` on the date ``as_of``, and ``sex_label``."""
    return members.withColumns(
        {
            "city_name": city_name(F.col("city_title")),
            "age": age_on(F.col("bdate"), as_of),
            "sex_label": sex_label(F.col("sex")),
        }
    )


def filter_segment(
    members: DataFrame,
    sex: int | None = None,
    known_city: bool = False,
    known_age: bool = False,
) -> DataFrame:
    """Filter members by ``sex`` code, if given, and optionally require a known city or age."""
    if sex is not None:
        members = members.filter(F.col("sex") == sex)
    if known_city:
        members = members.filter(F.col("city_name") != UNKNOWN_CITY)
    if known_age:
        members = members.filter(F.col("age") != UNKNOWN_AGE)
    return members


def project_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop_regex: str | None = None
) -> DataFrame:
    """Select the ``keep`` columns (all by default), excluding any whose name contains a match for ``drop_regex``."""
    return df.select(
        [
            name
            for name in keep or df.columns
            if not (drop_regex and re.search(drop_regex, name))
        ]
    )


def head(members: DataFrame, by: Sequence[str], limit: int = 5) -> DataFrame:
    """Preview each audience by returning the members with the highest ids, ranked in ``place``."""
    return top_k_per_group(members, by, [F.desc("id"), "pos"], limit)


def _weight(members: DataFrame) -> Column:
    return F.col("n") if "n" in members.columns else F.lit(1)


def value_counts(members: DataFrame, by: Sequence[str], *columns: str) -> DataFrame:
    """Return the member count ``n`` per audience and combination of ``columns``, including unknown values."""
    return members.groupBy(*by, *columns).agg(F.sum(_weight(members)).alias("n"))


def frequency_tables(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count members by city and by age in a single pass, returning ``field, value, n`` in long format."""
    fields = F.create_map(
        F.lit("city"), "city_name", F.lit("age"), F.col("age").cast("string")
    )
    return value_counts(
        members.select("*", F.explode(fields).alias("field", "value")),
        by,
        "field",
        "value",
    )


def top_values(
    members: DataFrame, by: Sequence[str], column: str, k: int = NUM_TOP_VALUES
) -> DataFrame:
    """Return the ``k`` most frequent values of ``city_name`` or ``age``, with their rank ``place`` and count ``n``.

    The unknown value is included in the ranking and filtered out afterwards, so a gap in ``place`` shows
    where it ranked.
    """
    top = top_k_per_group(
        value_counts(members, by, column), by, [F.desc("n"), column], k
    )
    return top.filter(F.col(column) != UNKNOWN_VALUES[column]).select(
        *by, column, "place", "n"
    )


def _member_count_aggregates(members: DataFrame) -> list[Column]:
    weight = _weight(members)
    return [
        F.sum(weight).alias("n"),
        F.sum(F.when(F.col("sex") == FEMALE, weight).otherwise(0)).alias("female"),
    ]


def _sex_share_columns() -> list[Column]:
    n, female = F.col("n"), F.col("female")
    female_columns = [female, percent(female, n, 3).alias("female_pct")]
    return [
        n,
        *female_columns,
        (n - female).alias("male"),
        percent(n - female, n, 3).alias("male_pct"),
    ]


def sex_share(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each audience's size ``n`` and female/male split. Any member not coded as female counts as male."""
    return (
        members.groupBy(*by)
        .agg(*_member_count_aggregates(members))
        .select(*by, *_sex_share_columns())
    )


def summary(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per audience with :func:`sex_share` and the :func:`top_values` in ``top_cities`` and ``top_ages``.

    Totals, cities and ages are aggregated and ranked together using three grouping sets.
    """
    grouped = members.groupingSets(
        [list(by), [*by, "city_name"], [*by, "age"]], *by, "city_name", "age"
    )
    counts = grouped.agg(
        F.grouping_id().alias("level"), *_member_count_aggregates(members)
    )
    top = top_k_per_group(
        counts, [*by, "level"], [F.desc("n"), "city_name", "age"], NUM_TOP_VALUES
    )

    def collect_ranked(column: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(
                    F.col(column) != UNKNOWN_VALUES[column], F.struct("place", column)
                )
            )
        )[column]

    totals = (F.max(name).alias(name) for name in ("n", "female"))
    report = top.groupBy(*by).agg(
        *totals,
        collect_ranked("city_name").alias("top_cities"),
        collect_ranked("age").alias("top_ages"),
    )
    return report.select(*by, *_sex_share_columns(), "top_cities", "top_ages")


def sex_distribution(members: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``sex_label, n, pct`` for each sex code present, excluding members with a null code."""
    counts = value_counts(members.filter(F.col("sex").isNotNull()), by, "sex")
    share = percent(F.col("n"), F.sum("n").over(Window.partitionBy(*by)))
    return counts.select(
        *by,
        sex_label(F.col("sex")).alias("sex_label"),
        "n",
        share.cast("int").alias("pct"),
    )


def age_histogram(
    members: DataFrame, by: Sequence[str], bins: int = AGE_BINS
) -> DataFrame:
    """Return ``sex_label, bin, lo, hi, n`` for equal-width bins over the age range of each audience and sex.

    The last bin includes the maximum age. If all ages are equal, the range is one year centred on that age.
    """
    group_keys = [*by, "sex"]
    min_age = F.col("youngest")
    max_age = F.col("oldest")
    raw_bin = integer_divide((F.col("age") - min_age) * bins, max_age - min_age)
    age_bin = F.when(max_age > min_age, F.least(raw_bin, F.lit(bins - 1))).otherwise(
        bins // 2
    )
    histograms = (
        value_counts(members.filter(F.col("sex").isNotNull()), group_keys, "age")
        .withColumn("youngest", F.min("age").over(Window.partitionBy(*group_keys)))
        .withColumn("oldest", F.max("age").over(Window.partitionBy(*group_keys)))
        .groupBy(*group_keys, min_age, max_age, age_bin.cast("int").alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy(*group_keys, min_age, max_age)
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("filled"))
    )
    margin = F.when(max_age == min_age, 0.5).otherwise(0.0)

    def bin_edge(index: Column) -> Column:
        return min_age - margin + index * (max_age - min_age + 2 * margin) / bins

    return histograms.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *by,
        sex_label(F.col("sex")).alias("sex_label"),
        "bin",
        bin_edge(F.col("bin")).alias("lo"),
        bin_edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.try_element_at("filled", "bin"), F.lit(0)).alias("n"),
    )


def city_shares(
    members: DataFrame, by: Sequence[str], k: int = NUM_SHARE_CITIES
) -> DataFrame:
    """Return ``city_name, is_other, n, pct`` for the top ``k`` known cities, plus one row for all other members."""
    counts = value_counts(members, by, "city_name")
    is_known = F.col("city_name") != UNKNOWN_CITY
    top = top_k_per_group(
        counts, by, [is_known.desc(), F.desc("n"), "city_name"], k
    ).filter(is_known)
    totals = counts.groupBy(*by).agg(
        F.lit(OTHER_CITIES).alias("city_name"), F.sum("n").alias("total")
    )
    audience_window = Window.partitionBy(*by)
    n = F.coalesce(
        "n", F.col("total") - F.coalesce(F.sum("n").over(audience_window), F.lit(0))
    )
    return top.unionByName(totals, allowMissingColumns=True).select(
        *by,
        "city_name",
        F.col("total").isNotNull().alias("is_other"),
        n.alias("n"),
        percent(n, F.max("total").over(audience_window)).cast("int").alias("pct"),
    )
