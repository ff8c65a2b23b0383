"""Graph analytics on the full crawled friendship network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.functions.profiles import UNKNOWN_AGE
from folkscope.operators import age_model, audience, network, profiles, responses
from folkscope.operators.network import Network
from folkscope.operators.network_map import NetworkMap
from folkscope.operators.suggestions import suggest_friends
from folkscope.plans import DEFAULT_AS_OF
from folkscope.session import run_concurrently
from folkscope.sources.output import Output
from folkscope.sources.tables import Tables
from folkscope.workspace import releases_stages, stage


def _read_friend_sets(spark: SparkSession, source: str) -> DataFrame:
    return responses.extract_friend_sets(Tables(spark, source).read("friend_lists"))


def _people(spark: SparkSession, source: str, as_of: date) -> DataFrame:
    return audience.add_demographics(
        profiles.get_latest_profiles(Tables(spark, source).read("member_pages")), as_of
    )


def friend_degree_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compute the degree distribution: the number of users with each friend count."""
    return network.compute_degree_distribution(_read_friend_sets(spark, source))


def friend_clustering(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return network.clustering(Network(_read_friend_sets(spark, source)))


def friend_homophily(
    spark: SparkSession, source: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute homophily: the share of friendships whose users match on city, sex or age."""
    return network.compute_homophily(
        Network(_read_friend_sets(spark, source)), _people(spark, source, as_of)
    )


def friend_pagerank(spark: SparkSession, source: str, steps: int = 20) -> DataFrame:
    """Compute each user's PageRank score."""
    return network.compute_pagerank(Network(_read_friend_sets(spark, source)), steps)


def friend_hops(
    spark: SparkSession, source: str, source_id: int | None = None
) -> DataFrame:
    """Compute each user's shortest-path distance from ``source_id``, which defaults to the highest-degree user."""
    return network.hops(Network(_read_friend_sets(spark, source)), source_id)


def friend_circles(spark: SparkSession, source: str, steps: int = 10) -> DataFrame:
    """Detect friend circles (graph communities) using label propagation."""
    return network.detect_circles(Network(_read_friend_sets(spark, source)), steps)


def friend_suggestions(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Recommend the top ``k`` non-friends for each user, ranked by mutual friend count."""
    return suggest_friends(Network(_read_friend_sets(spark, source)), k)


@releases_stages
def friend_network_map(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a layout of the full network as JSON at two zoom levels, and return ``map_nodes``.

    The user-level view consists of ``map_nodes`` and ``map_edges``; the circle-level view consists of
    ``circle_nodes`` and ``circle_links``.
    """
    graph = Network(_read_friend_sets(spark, source))
    network_map = NetworkMap(graph)
    datasets = {
        "map_nodes": network_map.people.select("id", "degree", "circle", "x", "y"),
        "map_edges": graph.edges,
        "circle_nodes": network_map.overview(),
        "circle_links": network_map.links,
    }
    return Output.at(spark, output).write_all(datasets, "json")["map_nodes"]


@releases_stages
def member_age_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    hold_out_every: int = 5,
) -> DataFrame:
    """Estimate missing ages from friendships and group memberships, and write them to ``estimated_ages``.

    Users whose id is a multiple of ``hold_out_every`` are held out of training and also get an estimate.
    The error on this holdout set is written to ``held_out_error``.
    """
    ages_df, memberships_df, graph = run_concurrently(
        spark,
        lambda: stage(_people(spark, source, as_of).select("id", "age")),
        lambda: stage(
            responses.memberships(Tables(spark, source).read("member_pages"))
        ),
        lambda: Network(_read_friend_sets(spark, source)),
    )
    is_training = (F.col("age") != UNKNOWN_AGE) & (F.col("id") % hold_out_every != 0)
    sink = Output.at(spark, output)
    estimates_df = age_model.estimate_ages(
        ages_df.filter(~is_training), ages_df.filter(is_training), graph, memberships_df
    )
    saved_df = sink.write("estimated_ages", estimates_df)
    sink.write(
        "held_out_error",
        age_model.evaluate_age_estimates(saved_df, ages_df.filter(is_training)),
    )
    return saved_df
