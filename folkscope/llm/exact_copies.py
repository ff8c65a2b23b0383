"""Exact deduplication by most-significant-digit (MSD) radix partitioning. Compares raw bytes, never hashes.

The radix key is a text's length followed by its bytes, and a digit is a chunk of that key. Each pass splits every
bucket of documents by their next digit. A document is resolved once it is alone in its bucket or its text is fully
consumed, at which point its bucket is its duplicate group. The chunk size grows with each pass, so a 1 MB text takes
six passes, and the first pass, which resolves most documents, shuffles only a short prefix of each.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.llm.frames import Keyed, materialize
from folkscope.operators.bloom import bloom_filter_rows
from folkscope.session import get_fixed_partition_count
from folkscope.workspace import compute_with_cleanup, drop_staged_table

INITIAL_CHUNK_BYTES = 64
CHUNK_GROWTH_FACTOR = 8
# Approximate target size of a shard. Larger buckets are salted across multiple tasks.
BYTES_PER_SHARD = 2**22
ROWS_PER_SHARD = 32


def exact_duplicate_groups(
    docs: DataFrame,
    *,
    ignore_ascii_case: bool = False,
    keep_largest_id: bool = False,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking exactly one row per group of identical texts as kept.

    The kept row has the smallest id, or the largest if ``keep_largest_id`` is set. A null id is kept only if its group
    has no non-null id, and only one of several identical rows is kept. Null text is treated as empty. Texts of any
    length are compared in full, byte for byte, except that ``ignore_ascii_case`` treats A-Z as a-z.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = Keyed.by(docs, id_column, F.xxhash64(content))
    texts = keyed.select(id=F.col(id_column), rest=content)
    groups = compute_with_cleanup(
        docs.sparkSession,
        _RadixPartitioner(texts, ignore_ascii_case, keep_largest_id).run,
    )

    def add_dedup_columns(rows: DataFrame, group: Column) -> DataFrame:
        is_unique = group.isNull()
        canonical = group["keeper"]
        dedup_columns = {
            "keep_id": F.when(is_unique, F.col(id_column)).otherwise(canonical["id"]),
            "group_size": F.coalesce(group["size"], F.lit(1)),
            "kept": is_unique | (canonical["doc"] == F.col(keyed.key)),
        }
        return rows.withColumns(dedup_columns)

    return keyed.finish(groups, add_dedup_columns)


def ascii_lower(content: Column) -> Column:
    """Lowercase A-Z in a binary column. Decoding as Latin-1 preserves all other bytes, including invalid UTF-8."""
    return F.encode(
        F.translate(F.decode(content, "ISO-8859-1"), ascii_uppercase, ascii_lowercase),
        "ISO-8859-1",
    )


class _RadixPartitioner:
    """Radix-partitions ``doc, id, rest`` rows, where ``rest`` is the unprocessed suffix of the text."""

    def __init__(
        self, texts: DataFrame, ignore_ascii_case: bool, keep_largest_id: bool
    ):
        self._texts = texts
        self._fold = ascii_lower if ignore_ascii_case else lambda content: content
        self._tasks = get_fixed_partition_count(texts.sparkSession)
        has_id = F.col("id").isNotNull()
        agg_func, precedence = (F.max, has_id) if keep_largest_id else (F.min, ~has_id)
        self._keeper = agg_func(
            F.struct(precedence.alias("precedence"), "id", "doc")
        ).alias("keeper")

    def run(self) -> DataFrame:
        """Materialize ``doc, keeper, size`` for every document that has a duplicate."""
        width = INITIAL_CHUNK_BYTES
        length = F.octet_length("rest").cast("long")
        prefixes = materialize(
            self._texts.select("doc", "id", length.alias("bucket"), self._digit(width))
        )
        prefix_matches = materialize(self._split(prefixes, F.lit(self._tasks)))
        drop_staged_table(prefixes)
        resolved = [
            prefix_matches.filter(F.col("bucket") <= width).select(
                "doc", "keeper", "size"
            )
        ]

        long_docs = prefix_matches.filter(F.col("bucket") > width).drop("bucket")
        suffixes = bloom_filter_rows(self._texts, long_docs.select("doc")).select(
            "doc", _drop_prefix(width)
        )
        candidates = materialize(suffixes.join(long_docs, "doc"))
        while not (pending := candidates.filter(length > 0)).isEmpty():
            width = min(width * CHUNK_GROWTH_FACTOR, 2**30)
            load = F.col("size") * F.greatest(
                length / BYTES_PER_SHARD, F.lit(1 / ROWS_PER_SHARD)
            )
            bucket = F.col("keeper.doc").alias("bucket")
            num_shards = F.least(F.ceil(load), F.lit(self._tasks))
            rows = pending.select(
                "doc",
                "id",
                bucket,
                num_shards.alias("shards"),
                self._digit(width),
                _drop_prefix(width),
            )
            previous = candidates
            candidates = materialize(
                self._split(rows, F.col("shards")).drop("bucket", "shards")
            )
            drop_staged_table(previous)
            resolved.append(
                materialize(
                    candidates.filter(length == 0).select("doc", "keeper", "size")
                )
            )
        return materialize(reduce(DataFrame.union, resolved))

    def _digit(self, width: int) -> Column:
        return self._fold(F.substring("rest", 1, width)).alias("digit")

    def _split(self, rows: DataFrame, num_shards: Column) -> DataFrame:
        """Return the rows whose ``bucket, digit`` is not unique, with the ``size`` and ``keeper`` of their new bucket.

        Counts are partially aggregated map-side, then replicated only to the shards that contain a bucket member.
        This way no single task receives a whole group, and the digit of a small group is not copied to every shard.
        """
        salted = rows.withColumn("shard", F.pmod(F.xxhash64("doc"), num_shards))
        aggregates = (
            F.count("*").alias("size"),
            self._keeper,
            F.collect_set("shard").alias("shard"),
        )
        buckets = (
            salted.groupBy("bucket", "digit").agg(*aggregates).filter(F.col("size") > 1)
        )
        replicated = buckets.withColumn("shard", F.explode("shard")).hint("merge")
        return salted.join(replicated, ["bucket", "shard", "digit"]).drop(
            "shard", "digit"
        )


def _drop_prefix(width: int) -> Column:
    return F.substr(F.col("rest"), F.lit(width + 1)).alias("rest")
