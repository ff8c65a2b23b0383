"""Measure what each filter removes under every possible filter order, without running each order.

Each document is reduced to a bitmask of the filters it fails. Spark counts the documents per mask, and all orders
are then evaluated at once with matrix operations on that small table of counts.
"""

from collections.abc import Mapping, Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folkscope.llm.frames import skew_join_aggregate, temp_column_name
from folkscope.session import ship_package

_REPORT_SCHEMA = (
    "part string, filter_order string, step int, filter string, "
    "kept long, removed long, redundant long, unique_fails long, shapley long"
)
_COST_FIELDS = ("cost", "cost_rank")


def audit_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    *,
    part: Column | str | None = None,
    losses: Mapping[str, Column] | None = None,
    costs: Mapping[str, Column | int] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with the ``filter`` applied at that step.

    ``failures`` maps each filter name to its failure condition, and ``filter_order`` joins the names with
    ``separator``. Metrics are computed per part, and zero counts are included:

    * ``kept``: documents remaining after the step.
    * ``removed``: documents dropped by the step.
    * ``redundant``: documents that fail the step's filter but were dropped earlier.
    * ``unique_fails``: documents that fail only the step's filter.
    * ``shapley``: the filter's ``removed`` summed over all orders, i.e. its Shapley value times the number of orders.
    * One column per entry in ``losses``: the sum of a boolean or integer expression, such as a label or a token count,
      over the removed documents.

    All orders keep the same documents but differ in cost. ``costs`` gives the integer cost of evaluating each filter
    on a document, such as the document length for a classifier. It adds ``cost``, the step's total cost over the
    documents that reach it, and ``cost_rank``, which is 1 for the part's cheapest orders; ties share a rank.

    A null condition counts as a pass, a null loss or cost as 0, and a null part as ``''``. Duplicate rows are each
    counted, other columns are ignored, and empty input gives an empty report. Loss names must not collide with other
    output columns. Each part has ``k * k!`` rows for ``k`` filters, so audit more than about eight in groups.
    """
    if not failures:
        raise ValueError("There must be a filter to audit.")
    if costs is not None and costs.keys() != failures.keys():
        raise ValueError("There must be a cost for each filter, and no other.")
    ship_package(docs.sparkSession)
    filter_names, losses = list(failures), dict(losses or {})
    cost_columns = [F.lit(costs[name]) for name in filter_names] if costs else []
    schema = StructType.fromDDL(_REPORT_SCHEMA)
    for name in [*losses, *(_COST_FIELDS if costs else ())]:
        if name.lower() in map(str.lower, schema.names):
            raise ValueError(f"Two result columns would be called {name!r}.")
        schema.add(name, "long")
    part = F.col(part) if isinstance(part, str) else F.lit(part)
    mask = sum(
        F.when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(failures.values())
    )
    weights = (
        F.coalesce(F.sum(weight.cast("long")), F.lit(0))
        for weight in [F.lit(1), *losses.values(), *cost_columns]
    )
    by_mask = docs.groupBy(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask")
    )
    mask_totals = by_mask.agg(
        *(weight.alias(f"weight_{i}") for i, weight in enumerate(weights))
    )
    loss_count = len(losses)

    def evaluate_orders(part_totals: pa.Table) -> pa.Table:
        return pa.table(
            _build_part_report(part_totals, filter_names, loss_count, separator),
            schema.names,
        )

    return mask_totals.groupBy("part").applyInArrow(evaluate_orders, schema)


def flag_duplicates(
    docs: DataFrame, content_column: str, *, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``later_copy``, true if a row with a smaller id has the same ``content_column`` value, such as a text hash.

    The flag is false if the id or content is null, and for all rows that share the smallest id.
    ``docs`` is scanned twice, so it should be narrow and materialized.
    """
    join_key = temp_column_name()
    min_id = temp_column_name()
    by_content = docs.groupBy(F.col(content_column).alias(join_key))
    id_ranges = by_content.agg(
        F.min(id_column).alias(min_id), F.max(id_column).alias("last")
    )
    duplicate_groups = id_ranges.filter(F.col("last") > F.col(min_id)).drop("last")
    joined = skew_join_aggregate(
        docs, duplicate_groups, F.col(content_column) == F.col(join_key), "left"
    )
    return joined.withColumn(
        "later_copy", (F.col(id_column) > F.col(min_id)).eqNullSafe(True)
    ).drop(join_key, min_id)


def removal_steps(fails: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the position of the first failed filter for each mask and order, or the filter count if all pass.

    This is the min-plus product of the masks with the filter ``positions`` of each order, where a passed filter
    costs more than any position.
    """
    num_filters = fails.shape[1]
    costs = np.where(fails, 0, num_filters).astype(np.int8)
    steps = np.full((len(fails), len(positions)), num_filters, np.int8)
    for cost, position in zip(costs.T, positions.T):
        np.minimum(steps, cost[:, None] + position, out=steps)
    return steps


@cache
def _filter_permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all permutations of ``count`` filters and their inverses, which map each filter to its position."""
    orders = np.array(list(permutations(range(count))), np.int8)
    return orders, np.argsort(orders, axis=1).astype(np.int8)


def _build_part_report(
    mask_totals: pa.Table, filter_names: Sequence[str], loss_count: int, separator: str
) -> list:
    """Build one part's report columns from the counts, losses and optional costs of its at most ``2 ** k`` masks."""
    count = len(filter_names)
    orders, positions = _filter_permutations(count)
    fails = (mask_totals["mask"].to_numpy()[:, None] >> np.arange(count)) & 1 == 1
    weights = np.column_stack([column.to_numpy() for column in mask_totals.columns[2:]])
    doc_counts = weights[:, 0]
    steps = removal_steps(fails, positions)

    step_totals = np.zeros((len(orders), count + 1, weights.shape[1]), np.int64)
    np.add.at(step_totals, (np.arange(len(orders)), steps), weights[:, None])
    removed, *losses = step_totals[:, :count, : 1 + loss_count].transpose(2, 0, 1)
    filter_costs = step_totals[:, :, 1 + loss_count :]
    redundant = [
        doc_counts @ (fails[:, orders[:, position]] & (steps < position))
        for position in range(count)
    ]
    unique_fails = doc_counts @ (fails & (fails.sum(axis=1, keepdims=True) == 1))
    shapley = np.take_along_axis(removed, positions, axis=1).sum(axis=0)

    labels = np.array(filter_names, object)[orders]
    filter_order = np.repeat([separator.join(order) for order in labels], count)
    step = np.tile(np.arange(1, count + 1, dtype=np.int32), len(orders))
    kept = doc_counts.sum() - removed.cumsum(axis=1)
    metrics = (
        kept,
        removed,
        np.column_stack(redundant),
        unique_fails[orders],
        shapley[orders],
    )
    columns = (
        filter_order,
        step,
        labels,
        *metrics,
        *losses,
        *(_compute_order_costs(filter_costs, orders) if filter_costs.size else ()),
    )
    return [
        pa.repeat(mask_totals["part"][0], orders.size),
        *(values.ravel() for values in columns),
    ]


def _compute_order_costs(
    filter_costs: np.ndarray, orders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cost of each step of each order, and each order's rank by total cost.

    ``filter_costs[order, position, filter]`` is the cost of running a filter on the documents removed at that position.
    The last position holds the documents that are never removed. A step processes the documents of its own position
    and all later ones.
    """
    input_costs = filter_costs[:, ::-1].cumsum(axis=1)[:, ::-1]
    costs = np.take_along_axis(input_costs[:, :-1], orders[:, :, None], axis=2)[:, :, 0]
    totals = costs.sum(axis=1)
    return costs, np.repeat(
        np.searchsorted(np.sort(totals), totals) + 1, orders.shape[1]
    )
