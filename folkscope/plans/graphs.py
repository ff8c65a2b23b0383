"""Friendship graph jobs for overlaps and communities, and the end-to-end comparison pipeline."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.operators import friendships, responses
from folkscope.operators.components import connected_components
from folkscope.operators.layout import compute_layout
from folkscope.operators.overlap import COHORT_KEYS, PAIR_KEYS, CohortReports, Overlaps
from folkscope.plans import DEFAULT_AS_OF
from folkscope.plans.communities import load_requested_overlaps
from folkscope.session import run_concurrently
from folkscope.sources import graph_files, versions
from folkscope.sources.output import Output
from folkscope.sources.tables import Tables
from folkscope.workspace import find_paths, releases_stages, stage

REQUEST_KEYS = ["request_id"]
COMMUNITY_KEYS = ["group_id"]
EDGE_LIST_DATASET = "edge_list"
COVERAGE_DATASET = "edge_list_requests"


class OverlapGraphs:
    """Friendship subgraphs induced by the overlap of each requested community pair, keyed by pair.

    ``edges`` has one row per friendship, with a ``mutual`` flag. ``people`` has every overlap member, with
    a ``readable`` flag that is true if their friend list was fetched successfully.
    """

    def __init__(self, overlaps: Overlaps, friend_lists: DataFrame):
        audiences = overlaps.ids()
        friend_sets = stage(
            responses.extract_friend_sets(
                friendships.filter_audience_fetches(friend_lists, audiences)
            )
        )
        hot_users = friendships.busy_people(audiences)
        self.edges = stage(
            friendships.induced_edges(
                audiences, PAIR_KEYS, friend_sets, hot_users, overlaps.large
            )
        )
        self.people = friendships.with_fetch_status(
            audiences, PAIR_KEYS, friend_sets, hot_users
        )
        self.per_request = overlaps.per_request
        self._overlaps = overlaps

    def edge_rows(self) -> DataFrame:
        """Return the full graphs. An unreadable member is a vertex only if a readable member lists them as a friend."""
        return friendships.with_vertices(
            self.edges, self.people.filter("readable"), PAIR_KEYS
        )

    def isolated(self) -> DataFrame:
        """Return the readable members that have no edges."""
        return friendships.isolated(self.people, self.edges, PAIR_KEYS)

    def save(self, output: Output) -> dict[str, DataFrame]:
        """Write ``edge_list``, and write and return ``nodes``, ``edges``, ``unreadable`` and ``edge_list_requests``.

        ``unreadable`` holds the ``error`` of each member's latest fetch, or null if none was attempted.
        ``edge_list_requests`` records the edge list version and the requests and audiences it was built for.
        """
        members = self.people.select(
            *PAIR_KEYS, F.col("id").alias("user_id"), "readable", "error"
        )
        rows = stage(
            self.per_request(
                self.edges.drop("mutual").unionByName(members, allowMissingColumns=True)
            )
        )
        edge_rows = rows.filter(F.coalesce("readable", F.lit(True))).select(
            *REQUEST_KEYS, *friendships.EDGE_COLUMNS
        )
        version_path = output.next_version(EDGE_LIST_DATASET)
        metadata = {
            "unreadable": rows.filter(~F.col("readable")).select(
                *REQUEST_KEYS, F.col("user_id").alias("id"), "error"
            ),
            COVERAGE_DATASET: self._overlaps.audiences().withColumn(
                "version", F.lit(posixpath.basename(version_path))
            ),
        }

        def publish() -> dict[str, DataFrame]:
            graph = graph_files.publish_graph(edge_rows, REQUEST_KEYS, output)
            isolated_nodes = graph["nodes"].filter(F.col("value") == 0)
            edge_list = friendships.with_vertices(
                edge_rows.dropna(), isolated_nodes, REQUEST_KEYS
            )
            graph_files.write_edges(edge_list, REQUEST_KEYS, version_path)
            return graph

        graph, saved_metadata = run_concurrently(
            output.spark, publish, lambda: output.write_all(metadata)
        )
        return graph | saved_metadata


def _validate_request_coverage(overlaps: Overlaps, output: Output) -> DataFrame:
    """Return the requests with their audiences, raising ``ValueError`` unless the saved edge list covers them all."""
    if not find_paths(output.spark, output.path(COVERAGE_DATASET)):
        raise ValueError(
            f"{output.folder} holds no edges of an earlier run; run without reuse_edges"
        )
    version = posixpath.basename(
        versions.current(output.spark, output.path(EDGE_LIST_DATASET))
    )
    required = stage(overlaps.audiences().withColumn("version", F.lit(version)))
    if uncovered := required.join(
        output.read(COVERAGE_DATASET), required.columns, "left_anti"
    ).first():
        raise ValueError(
            f"The saved edges do not cover request {uncovered.request_id} with its present communities and members; "
            "run without reuse_edges"
        )
    return required


def _republish_saved_graphs(
    requests: DataFrame, output: Output
) -> dict[str, DataFrame]:
    """Republish ``requests`` from their saved edges, returning the same datasets as :meth:`OverlapGraphs.save`."""
    edges = graph_files.read_edges(
        output.spark, REQUEST_KEYS, output.path(EDGE_LIST_DATASET)
    )
    graph = graph_files.publish_graph(
        stage(edges.join(requests, REQUEST_KEYS, "left_semi")), REQUEST_KEYS, output
    )
    return graph | {"unreadable": output.read("unreadable"), COVERAGE_DATASET: requests}


def _publish_edge_files(path: str, keys: list[str], output: Output) -> DataFrame:
    return graph_files.publish_graph(
        stage(graph_files.read_edges(output.spark, keys, path)), keys, output
    )["nodes"]


def load_requested_graphs(spark: SparkSession, source: str) -> OverlapGraphs:
    """Load the overlap graphs for the community pairs in the ``run_requests`` table."""
    return OverlapGraphs(
        load_requested_overlaps(spark, source),
        Tables(spark, source).read("friend_lists"),
    )


def load_friends(spark: SparkSession, source: str) -> DataFrame:
    """Load friend lists as directed edges, keeping a row for each empty or unreadable list."""
    return responses.extract_friend_entries(Tables(spark, source).read("friend_lists"))


@releases_stages
def publish_saved_graph(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish ``nodes`` and ``edges`` from the saved edge files in ``source``, without reading friend lists."""
    return _publish_edge_files(source, REQUEST_KEYS, Output.at(spark, output))


@releases_stages
def import_edge_file(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish ``nodes`` and ``edges`` of one graph from the CSV in ``source``. Only the two id columns are required."""
    return _publish_edge_files(source, [], Output.at(spark, output))


@releases_stages
def friend_graph_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build each request's friendship graph, write its ``edge_list``, and publish ``nodes`` and ``edges``."""
    return load_requested_graphs(spark, source).save(Output.at(spark, output))["nodes"]


@releases_stages
def community_comparison_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    reuse_edges: bool = False,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Run the end-to-end comparison, writing the reports and friendship graphs, and return a summary of the output.

    ``requests`` overrides the ``run_requests`` table. With ``reuse_edges``, the graph is built from the
    edge list a previous run wrote to ``output``, and friend lists are not read. Reuse raises ``ValueError``
    before anything is written unless that edge list covers every request and its current audience.
    """
    if reuse_edges and output is None:
        raise ValueError("reuse_edges needs the output folder of an earlier run")
    tables = Tables(spark, source)
    sink = Output.at(spark, output)
    requests = tables.read("run_requests") if requests is None else requests
    overlaps = Overlaps(requests, tables.read("member_pages"), profiles=True)
    covered_requests = (
        _validate_request_coverage(overlaps, sink) if reuse_edges else None
    )

    def publish() -> dict[str, DataFrame]:
        if reuse_edges:
            return _republish_saved_graphs(covered_requests, sink)
        return OverlapGraphs(overlaps, tables.read("friend_lists")).save(sink)

    reports, graph = run_concurrently(
        spark,
        lambda: sink.write_all(CohortReports(overlaps, as_of).all_tables()),
        publish,
    )
    return sink.write("summary", _build_run_summary(reports["report"], graph))


def _build_run_summary(report: DataFrame, graph: dict[str, DataFrame]) -> DataFrame:
    """Union the counts from each dataset in long format, then pivot once to get a column per metric."""
    count_metrics = {"unread": "unreadable", "edges": "edges", "vertices": "nodes"}
    metrics = report.select(
        *REQUEST_KEYS, F.concat("cohort", F.lit("_members")).alias("figure"), "n"
    )
    metrics = metrics.union(
        graph[COVERAGE_DATASET].select(*REQUEST_KEYS, F.lit("audience"), "audience")
    )
    for metric, dataset in count_metrics.items():
        metrics = metrics.union(
            graph[dataset].select(*REQUEST_KEYS, F.lit(metric), F.lit(1))
        )
    metric_names = [
        *(f"{cohort}_members" for cohort in COHORT_KEYS),
        "audience",
        *count_metrics,
    ]
    return (
        metrics.groupBy(*REQUEST_KEYS)
        .pivot("figure", metric_names)
        .sum("n")
        .dropna(subset=["audience"])
        .fillna(0)
    )


def overlap_friend_edges(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per friendship within each overlap, flagging mutual ones."""
    graphs = load_requested_graphs(spark, source)
    return graphs.per_request(graphs.edges)


def isolated_members(spark: SparkSession, source: str) -> DataFrame:
    """Find the overlap members who have a readable friend list but no friends within the overlap."""
    graphs = load_requested_graphs(spark, source)
    return graphs.per_request(
        graphs.isolated().select(
            *PAIR_KEYS, "id", F.col("listed").alias("outside_friends")
        )
    )


def overlap_components(spark: SparkSession, source: str) -> DataFrame:
    """Compute the connected components of each overlap's friendship graph."""
    graphs = load_requested_graphs(spark, source)
    return graphs.per_request(connected_components(graphs.edge_rows(), PAIR_KEYS))


def friend_graph_layout(spark: SparkSession, source: str) -> DataFrame:
    """Compute layout coordinates for the vertices of each overlap's friendship graph."""
    graphs = load_requested_graphs(spark, source)
    return graphs.per_request(compute_layout(graphs.edge_rows(), PAIR_KEYS))


def _stage_members_and_friend_sets(spark: SparkSession, source: str) -> list[DataFrame]:
    tables = Tables(spark, source)
    return run_concurrently(
        spark,
        lambda: stage(responses.memberships(tables.read("member_pages"))),
        lambda: stage(responses.extract_friend_sets(tables.read("friend_lists"))),
    )


def community_cohesion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the edge count, isolated member count and density of each community's friendship graph."""
    memberships, friend_sets = _stage_members_and_friend_sets(spark, source)
    return friendships.compute_cohesion(memberships, COMMUNITY_KEYS, friend_sets)


def community_hubs(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` members by degree within each community."""
    memberships, friend_sets = _stage_members_and_friend_sets(spark, source)
    return friendships.hubs(memberships, COMMUNITY_KEYS, friend_sets, k)


def community_prospects(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """Return the ``k`` non-members with the most friends in each community, as its likeliest new members."""
    memberships, friend_sets = _stage_members_and_friend_sets(spark, source)
    return friendships.find_top_prospects(memberships, COMMUNITY_KEYS, friend_sets, k)
