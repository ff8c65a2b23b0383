"""Resampling data sources to target mixture weights using Poisson sampling."""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.llm.frames import skew_join_aggregate, materialize, temp_column_name
from folkscope.operators.sizes import estimate_task_count

STORED_BYTES_PER_PARTITION = 8 * 2**20


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    budget: float | None = None,
    size: Column | None = None,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return ``source, n_docs, size, weight, rate``, where ``rate`` is the expected number of copies per document.

    ``size`` is the size of a document, by default in characters; a null or negative size counts as 0. ``budget`` is
    the target total size of the mix, by default that of ``docs``, and ``weight`` is each source's fraction of it.
    Fractions are proportional to ``weights``, and unlisted sources get 0. Without ``weights`` they are proportional
    to ``size ** (1 / temperature)``, which upsamples small sources. A null source is treated as a regular source.
    Missing or zero-size sources get no weight, and the full budget is split among the rest.
    """
    if temperature <= 0 or not all(
        isfinite(x) and x >= 0 for x in [budget or 0, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive, and the budget and weights finite and not negative."
        )
    doc_size = F.greatest(F.length(text) if size is None else size, F.lit(0))
    doc_sizes = docs.select(F.col(source).alias("source"), doc_size.alias("size"))
    source_stats = materialize(
        doc_sizes.groupBy("source").agg(
            F.count("*").alias("n_docs"), F.sum("size").alias("size")
        )
    )
    raw_weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(F.col("source"), weights)
    )
    raw_weight = F.when(F.col("size") > 0, raw_weight).otherwise(0.0)
    total_size, total_weight = source_stats.agg(
        F.sum("size"), F.sum(raw_weight)
    ).first()
    weight = raw_weight / (total_weight or 1.0)
    rate = F.try_divide(
        weight * F.lit(total_size if budget is None else budget), F.col("size")
    )
    return source_stats.withColumns(
        {"weight": weight, "rate": F.coalesce(rate, F.lit(0.0))}
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    partitions: int | None = None,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, with mean ``rate``, and shuffle the result.

    ``rates`` has one row per ``source``, as returned by :func:`compute_sampling_rates`; sources without a rate are
    dropped. The result adds a zero-based ``copy`` index and is globally sorted by the added ``shuffle_key``.
    ``partitions`` defaults to an estimate from the stored size of ``docs``; set it if the mix is many times larger.

    Counts and order are derived from hashes of ``seed``, id and text, so they are stable across retries and
    repartitioning. Null ids and texts are hashed too, and rows with the same id and text get equal counts and keys.
    """
    rate_col = temp_column_name()
    hash_col = temp_column_name()
    copy_col = temp_column_name()
    positive_rates = rates.filter(F.col("rate") > 0).select(
        F.struct("source", "rate").alias(rate_col)
    )
    docs_with_rates = skew_join_aggregate(
        docs, positive_rates, F.col(source).eqNullSafe(F.col(rate_col)["source"])
    )
    hashed = docs_with_rates.withColumn(
        hash_col, F.xxhash64(F.lit(seed), id_column, text)
    )
    uniform = (F.shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52
    num_copies = poisson_quantile(uniform, F.col(rate_col)["rate"])
    copies = hashed.withColumn(
        copy_col, F.explode(F.array_remove(F.sequence(F.lit(-1), num_copies - 1), -1))
    )
    keyed = copies.withColumns(
        {"copy": F.col(copy_col), "shuffle_key": F.xxhash64(hash_col, copy_col)}
    )
    return _sort_by_hash_key(
        keyed.drop(rate_col, hash_col, copy_col),
        partitions or estimate_task_count(docs, STORED_BYTES_PER_PARTITION),
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``, for a positive ``mean``.

    Terms are computed in log space, so a mean in the thousands does not underflow. The sum is truncated where the
    remaining tail is negligible in double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["reached"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(mean / (count + 1))).alias("log_term"),
            cdf.alias("reached"),
            (acc["quantile"] + (cdf < probability).cast("int")).alias("quantile"),
        )

    counts = F.sequence(F.lit(0), F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int"))
    initial = F.struct(
        (-mean).alias("log_term"),
        F.lit(0.0).alias("reached"),
        F.lit(0).alias("quantile"),
    )
    return F.aggregate(counts, initial, add_term)["quantile"]


def _sort_by_hash_key(df: DataFrame, partitions: int) -> DataFrame:
    """Sort globally by ``shuffle_key``. Hashes are uniform, so fixed-width ranges avoid a sampling pass for bounds."""
    hash_prefix = F.shiftright("shuffle_key", 32) + 2**31
    partitioned = df.repartitionById(
        partitions, F.shiftright(hash_prefix * partitions, 32).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def _lookup_source_weight(
    source: Column, weights: Mapping[str | None, float]
) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())),
    )
    weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
        weight_map[source.cast("string")]
    )
    return F.coalesce(weight, F.lit(0.0))
