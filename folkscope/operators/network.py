"""Graph metrics over the entire crawled friendship network."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folkscope.functions.numeric import count_unordered_pairs
from folkscope.functions.profiles import FEMALE, MALE, UNKNOWN_AGE, UNKNOWN_CITY
from folkscope.operators import friendships
from folkscope.operators.friendships import EDGE_COLUMNS
from folkscope.operators.neighborhoods import (
    Messages,
    PartitionedGraph,
    VertexProgram,
    combine_messages,
)
from folkscope.operators.ranking import with_running_total
from folkscope.operators.sizes import estimate_task_count
from folkscope.operators.skew import SALT_COLUMN, HotKeys, with_group_size
from folkscope.workspace import stage

EDGE_BYTES_PER_TASK = 4 * 2**20
LABEL_PROPAGATION_STEPS = 10
# Broadcast a search frontier when its row count is at most this threshold.
BROADCAST_FRONTIER = 100_000
SIMILAR_AGE_YEARS = 2


def edge_rows(friend_lists: DataFrame) -> DataFrame:
    """Convert error-free friend lists to distinct edge rows, ignoring users who appear in their own list."""
    friend_ids = F.array_remove("friends", F.col("id"))
    pairs = friend_lists.filter(F.col("error").isNull()).select(
        "id", F.explode_outer(friend_ids).alias("friend")
    )
    return pairs.select(
        *friendships.canonical_edge_columns(F.col("id"), F.col("friend"))
    ).distinct()


def compute_degree_distribution(friend_lists: DataFrame) -> DataFrame:
    """Return ``degree, people, share_at_least``: the user count per degree and the fraction with at least that degree."""
    counts = (
        friendships.degrees(edge_rows(friend_lists), [])
        .groupBy("degree")
        .agg(F.count("*").alias("people"))
    )
    share_at_least = (F.col("total") - F.col("before")) / F.col("total")
    return with_running_total(counts, [], ["degree"], "people").select(
        "degree", "people", share_at_least.alias("share_at_least")
    )


class Network:
    """The friendship graph: its staged ``edges``, the ``degrees`` of all vertices, and its high-degree ``hubs``."""

    def __init__(self, friend_lists: DataFrame):
        rows = stage(edge_rows(friend_lists))
        self.edges = friendships.drop_self_loops(rows)
        self.degrees = stage(friendships.degrees(rows, []))
        self.hubs = HotKeys(self.degrees.withColumnRenamed("degree", "load"))

    def attach(
        self,
        rows: DataFrame,
        end: str,
        vertex_attrs: DataFrame,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Join ``vertex_attrs`` to edge-derived ``rows`` on the endpoint column ``end``, salting the hub keys."""
        return self.hubs.join(
            rows, vertex_attrs.withColumnRenamed("id", end), [end], spread_by=spread_by
        )

    def with_both_ends(self, vertex_attrs: DataFrame) -> DataFrame:
        """Return the edges with the ``vertex_attrs`` of both endpoints, as the structs ``user`` and ``friend``."""
        edges = self.edges
        for end, struct_name in zip(EDGE_COLUMNS, ("user", "friend")):
            endpoint_attrs = vertex_attrs.select(
                "id", F.struct(*vertex_attrs.drop("id").columns).alias(struct_name)
            )
            edges = self.attach(edges, end, endpoint_attrs, EDGE_COLUMNS)
        return edges

    def spread(
        self,
        program: VertexProgram,
        snapshot_steps: Sequence[int],
        to_self: bool = False,
    ) -> list[DataFrame]:
        """Run ``program`` and stage ``id, value`` after each of ``snapshot_steps``. ``to_self`` adds self-loops."""
        with closing(
            PartitionedGraph(self.degrees, self._arcs(to_self), self.hubs)
        ) as graph:
            return graph.spread(program, [max(step, 0) for step in snapshot_steps])

    @contextmanager
    def routes(self, to_self: bool = False) -> Iterator["Routes"]:
        """Yield the directed edges, cached for an iterative computation. ``to_self`` adds a self-loop to every vertex."""
        routes = Routes(self._arcs(to_self), self.hubs)
        try:
            yield routes
        finally:
            routes.close()

    def _arcs(self, to_self: bool) -> DataFrame:
        arcs = friendships.to_directed_edges(self.edges, [])
        return arcs.union(self.degrees.select("id", "id")) if to_self else arcs


class Routes:
    """Directed edges partitioned and sorted once by source, so that each iteration shuffles only per-vertex values.

    A hub's edges are salted across many partitions. A lost partition is recomputed from the staged edges.
    """

    def __init__(self, arcs: DataFrame, hubs: HotKeys):
        self._hubs = hubs
        self._partitions = estimate_task_count(arcs, EDGE_BYTES_PER_TASK)
        self._keys = ["id", *hubs.salts()]
        partitioned_arcs = hubs.split(arcs, ["id"], ["neighbor"]).repartition(
            self._partitions, *self._keys
        )
        self._arcs = partitioned_arcs.sortWithinPartitions(*self._keys).persist()
        self._arcs.count()

    def send(self, values: DataFrame, broadcast: bool = False) -> DataFrame:
        """Emit each row of ``values`` once per neighbor of its ``id``, with ``id`` replaced by that neighbor."""
        if broadcast:
            messages = self._arcs.join(F.broadcast(values), "id")
        else:
            partitioned_values = self._hubs.replicate(values, ["id"]).repartition(
                self._partitions, *self._keys
            )
            messages = self._arcs.join(partitioned_values.hint("merge"), self._keys)
        return messages.drop("id", SALT_COLUMN).withColumnRenamed("neighbor", "id")

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._arcs.unpersist()


def clustering(network: Network) -> DataFrame:
    """Return ``id, degree, triangles, clustering``: each vertex's triangle count and local clustering coefficient.

    Every edge is oriented toward its higher-degree endpoint, so no out-degree exceeds the square root of twice
    the edge count, and hubs have almost no outgoing edges (Schank and Wagner, 2005). Each triangle is then found
    once, by intersecting the adjacency lists of an edge's endpoints.
    """
    points_to_user = F.col("friend.degree") <= F.col("user.degree")
    oriented_edges = network.with_both_ends(network.degrees).select(
        F.when(points_to_user, F.col("friend_id"))
        .otherwise(F.col("user_id"))
        .alias("id"),
        F.when(points_to_user, F.col("user_id"))
        .otherwise(F.col("friend_id"))
        .alias("upper"),
    )
    adjacency = stage(
        oriented_edges.groupBy("id").agg(F.collect_list("upper").alias("above"))
    )
    wedges = adjacency.filter(F.size("above") > 1).select(
        F.col("id").alias("lowest"),
        F.col("above").alias("above_lowest"),
        F.explode("above").alias("middle"),
    )
    triangles = network.attach(wedges, "middle", adjacency, ["lowest"]).select(
        "lowest",
        "middle",
        F.explode(F.array_intersect("above_lowest", "above")).alias("highest"),
    )
    triangle_vertices = triangles.select(
        F.explode(F.array("lowest", "middle", "highest")).alias("id")
    )
    coefficient = F.try_divide("triangles", count_unordered_pairs(F.col("degree")))
    return (
        network.degrees.join(
            triangle_vertices.groupBy("id").agg(F.count("*").alias("triangles")),
            "id",
            "left",
        )
        .fillna(0, ["triangles"])
        .withColumn("clustering", F.coalesce(coefficient, F.lit(0.0)))
    )


def compute_homophily(network: Network, people: DataFrame) -> DataFrame:
    """Return ``trait, edges, alike, share``: how often friends match on city, sex or age, where both values are known.

    ``people`` has one row per ``id`` with ``city_name``, ``sex`` and ``age``.
    """
    user_traits = people.select(
        "id",
        F.nullif("city_name", F.lit(UNKNOWN_CITY)).alias("city"),
        F.when(F.col("sex").isin(FEMALE, MALE), F.col("sex")).alias("sex"),
        F.nullif("age", F.lit(UNKNOWN_AGE)).alias("age"),
    )
    match_conditions = {
        "city": F.col("user.city") == F.col("friend.city"),
        "sex": F.col("user.sex") == F.col("friend.sex"),
        "age": F.abs(F.col("user.age") - F.col("friend.age")) <= SIMILAR_AGE_YEARS,
    }
    counts = (
        F.struct(
            F.lit(trait).alias("trait"),
            F.count(is_match).alias("edges"),
            F.count_if(is_match).alias("alike"),
        )
        for trait, is_match in match_conditions.items()
    )
    trait_counts = network.with_both_ends(stage(user_traits)).agg(
        F.array(*counts).alias("traits")
    )
    return trait_counts.select(F.inline("traits")).withColumn(
        "share", F.try_divide("alike", "edges")
    )


def compute_pagerank(
    network: Network, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``id, score`` after ``steps`` power iterations from a uniform distribution. The scores sum to 1.

    Isolated (dangling) vertices all have the same score and redistribute it uniformly, so it follows from a
    scalar recurrence and needs no pass over the data.
    """
    vertex_count, isolated_count = network.degrees.agg(
        F.count("*"), F.count_if(F.col("degree") == 0)
    ).first()
    vertex_count = max(vertex_count, 1)
    base_scores = [1 / vertex_count]
    for _ in range(steps):
        base_scores.append(
            (1 - damping + damping * isolated_count * base_scores[-1]) / vertex_count
        )
    program = VertexProgram(
        np.float64,
        first=lambda ids: np.full(len(ids), base_scores[0]),
        tell=lambda scores, degrees: scores / np.maximum(degrees, 1),
        reduce=_sum_contributions,
        update=lambda shares, step: base_scores[step] + damping * shares,
    )
    return network.spread(program, [steps])[0].toDF("id", "score")


def _sum_contributions(
    receivers: np.ndarray, shares: np.ndarray, weights: np.ndarray
) -> Messages:
    unique_receivers = np.flatnonzero(np.bincount(receivers))
    return (
        unique_receivers,
        np.bincount(receivers, shares * weights)[unique_receivers],
        np.ones_like(unique_receivers),
    )


def detect_circles(network: Network, steps: int = LABEL_PROPAGATION_STEPS) -> DataFrame:
    """Detect communities (``id, circle, circle_size``) by synchronous label propagation (Raghavan et al., 2007).

    In each step, every vertex adopts the most frequent label among itself and its neighbors; ties go to the smallest.
    """
    (labels,) = propagate_labels(network, [steps])
    return with_group_size(labels, ["circle"], "circle_size", ["id"]).select(
        "id", "circle", "circle_size"
    )


def propagate_labels(
    network: Network, snapshot_steps: Sequence[int]
) -> list[DataFrame]:
    """Stage the ``id, circle`` labels of :func:`detect_circles` after each of ``snapshot_steps``, in a single run."""
    program = VertexProgram(
        np.int64, first=lambda ids: ids, reduce=_select_most_frequent_labels
    )
    return [
        labels.toDF("id", "circle")
        for labels in network.spread(program, snapshot_steps, to_self=True)
    ]


def _select_most_frequent_labels(
    receivers: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Messages:
    receivers, labels, votes = combine_messages(receivers, labels, weights)
    max_votes = np.zeros(receivers.max(initial=0) + 1, np.int64)
    np.maximum.at(max_votes, receivers, votes)
    candidates = np.flatnonzero(votes == max_votes[receivers])
    selected = candidates[np.diff(receivers[candidates], prepend=-1) > 0]
    return receivers[selected], labels[selected], votes[selected]


def hops(network: Network, source_id: int | None = None) -> DataFrame:
    """Return ``id, source_id, hops``: shortest-path distances from one source, by default the highest-degree vertex.

    The search needs one iteration per level, so chains of degree-2 vertices are first contracted into single
    weighted edges. Distances are then relaxed from the vertices that just improved until convergence, and chain
    vertices derive theirs from the chain's endpoints. ``hops`` is null for unreachable vertices.
    """
    if source_id is None:
        highest_degree_id = F.min_by("id", F.struct(-F.col("degree"), "id"))
        source_id = network.degrees.agg(highest_degree_id).first()[0]
    source = F.lit(source_id).cast("long")
    is_chain_vertex = (F.col("degree") == 2) & (F.col("id") != source)
    walks = _traverse_chains(
        network, network.degrees.filter(is_chain_vertex).select("id")
    )

    direct_edges = network.with_both_ends(network.degrees.filter(~is_chain_vertex))
    # The two walks of a vertex adjacent to a junction (a non-chain vertex) give the chain's endpoints and length.
    directed_walks = walks.withColumn("way", F.explode(F.array(F.lit(0), F.lit(1))))
    backward = F.col("walks")[F.col("way")]
    forward = F.col("walks")[1 - F.col("way")]
    shortcut_arcs = directed_walks.filter(backward["length"] == 1).select(
        backward["end"], forward["end"], forward["length"] + 1
    )
    arcs = (
        friendships.to_directed_edges(direct_edges, [])
        .withColumn("length", F.lit(1).cast("long"))
        .union(shortcut_arcs)
    )
    with closing(Routes(arcs, network.hubs)) as routes:
        junction_distances = _compute_shortest_paths(
            routes, network.degrees.filter(F.col("id") == source).select("id")
        )

    endpoint_distances = network.attach(
        walks.select("id", F.inline("walks")), "end", junction_distances, ["id"]
    )
    distances = junction_distances.union(
        endpoint_distances.groupBy("id").agg(F.min(F.col("hops") + F.col("length")))
    )
    all_vertices = network.degrees.join(distances, "id", "left")
    return all_vertices.select(
        "id", source.alias("source_id"), F.col("hops").cast("int")
    )


def _traverse_chains(network: Network, chain_vertices: DataFrame) -> DataFrame:
    """Return the two ``walks`` from each chain vertex to the endpoints of its chain, using pointer jumping.

    A walk starts through the neighbor ``via`` and reaches ``end`` from ``last`` after ``length`` hops. Each iteration
    joins a walk to the one that continues from its end, doubling its reach. If no additional walk finishes in an
    iteration, only cycles remain, and those are unreachable from the source.
    """
    walk_type = "struct<via: long, end: long, last: long, length: long>"
    first_step = F.struct("neighbor", "neighbor", "id", F.lit(1)).cast(walk_type)
    chain_arcs = network.attach(
        friendships.to_directed_edges(network.edges, []),
        "id",
        chain_vertices,
        ["neighbor"],
    )
    walks = stage(
        chain_arcs.groupBy("id").agg(F.collect_list(first_step).alias("walks"))
    )
    prev_active_count = None
    while True:
        exploded_walks = walks.select("id", F.inline("walks"))
        next_walks = walks.select(F.col("id").alias("end"), "walks")
        continuation = F.get(
            F.filter("walks", lambda walk: walk["via"] != F.col("last")), 0
        )
        joined = network.hubs.join(
            exploded_walks, next_walks, ["end"], "left", spread_by=["id"]
        ).withColumn("further", continuation)
        extended_walk = F.struct(
            "via",
            *(
                F.coalesce(f"further.{name}", name).alias(name)
                for name in ("end", "last")
            ),
            (F.col("length") + F.coalesce("further.length", F.lit(0))).alias("length"),
        )
        extended_count = F.count("further").alias("moved")
        walks = stage(
            joined.groupBy("id").agg(
                F.collect_list(extended_walk).alias("walks"), extended_count
            )
        )
        (active_count,) = walks.agg(F.sum("moved")).first()
        if not active_count or active_count == prev_active_count:
            return walks.filter(F.col("moved") == 0).drop("moved")
        prev_active_count = active_count


def _compute_shortest_paths(routes: Routes, start: DataFrame) -> DataFrame:
    """Return ``id, hops`` for every vertex reachable from ``start``, using ``length`` as the edge weight."""
    distances = start.select(
        "id", F.lit(0).cast("long").alias("hops"), F.lit(True).alias("improved")
    )
    while frontier_size := (
        frontier := distances.filter("improved").drop("improved")
    ).count():
        candidates = routes.send(
            frontier, broadcast=frontier_size <= BROADCAST_FRONTIER
        )
        candidates = candidates.select(
            "id", (F.col("hops") + F.col("length")).alias("offer")
        )
        current_distance = F.min("hops")
        candidate_distance = F.min("offer")
        grouped = distances.unionByName(candidates, allowMissingColumns=True).groupBy(
            "id"
        )
        is_improved = current_distance.isNull() | (
            candidate_distance < current_distance
        )
        distances = stage(
            grouped.agg(
                F.least(current_distance, candidate_distance).alias("hops"),
                is_improved.alias("improved"),
            )
        )
    return distances.drop("improved")
