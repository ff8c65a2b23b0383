"""Estimate the ages of members who do not disclose them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.functions.profiles import UNKNOWN_AGE
from folkscope.operators import friendships
from folkscope.operators.network import Network
from folkscope.operators.skew import skew_join

MAX_AGE = 125
# Fallback estimate for when the training data contains no known ages.
DEFAULT_AGE = 30.0
FRIEND_WEIGHT = 2
COMMUNITY_WEIGHT = 1


def estimate_ages(
    people: DataFrame, known_ages: DataFrame, network: Network, memberships: DataFrame
) -> DataFrame:
    """Add ``predicted_age`` to ``people``, using only the ``id, age`` rows of ``known_ages`` as training data.

    The estimate is a weighted median of votes. Each friend with a known age contributes that age, and the person's
    communities contribute one lower-weight vote, the mean of their median ages. That vote breaks ties and covers
    people with no such friends. Votes are whole years capped at ``MAX_AGE``, which bounds the number of distinct
    values buffered per median.
    """
    ages = known_ages.select("id", F.least("age", F.lit(MAX_AGE)).alias("vote"))
    friends = network.attach(
        friendships.to_directed_edges(network.edges, []), "neighbor", ages, ["id"]
    )
    friend_votes = friends.select("id", "vote", F.lit(FRIEND_WEIGHT).alias("votes"))

    members = skew_join(memberships, ages, ["id"], spread_by=["group_id"])
    community_medians = members.groupBy("group_id").agg(
        F.median("vote").alias("typical")
    )
    community_votes = (
        skew_join(memberships, community_medians, ["group_id"], spread_by=["id"])
        .groupBy("id")
        .agg(
            F.round(F.avg("typical")).cast("int").alias("vote"),
            F.lit(COMMUNITY_WEIGHT).alias("votes"),
        )
    )

    votes = friend_votes.unionByName(community_votes)
    medians = votes.groupBy("id").agg(
        F.percentile("vote", 0.5, F.col("votes")).alias("predicted_age")
    )
    global_median = ages.agg(F.median("vote")).scalar()
    predicted = F.coalesce("predicted_age", global_median, F.lit(DEFAULT_AGE))
    return people.join(medians, "id", "left").withColumn("predicted_age", predicted)


def evaluate_age_estimates(estimates: DataFrame, known_ages: DataFrame) -> DataFrame:
    """Return ``people, mean_error, baseline_error``: the MAE of the estimates and of a median-known-age baseline."""
    baseline = known_ages.agg(F.median("age")).scalar()
    return (
        estimates.filter(F.col("age") != UNKNOWN_AGE)
        .withColumn("baseline", baseline)
        .agg(
            F.count("*").alias("people"),
            F.avg(F.abs(F.col("age") - F.col("predicted_age"))).alias("mean_error"),
            F.avg(F.abs(F.col("age") - F.col("baseline"))).alias("baseline_error"),
        )
    )
