"""Drop non-matching rows before a shuffle, using a Bloom filter of the other side's join keys."""

from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.operators.sizes import is_small_table

# Gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 2**28

_WORD_BITS = 64
_PAGE_WORDS = 512
_MAX_PROBES = 6


def bloom_filter_rows(
    df: DataFrame, keys: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows of ``df`` that match ``keys`` on its columns, plus a few false positives. ``df`` is not shuffled.

    ``keys`` is read twice, so it should be stored or staged. At most ``max_bytes`` are broadcast regardless of the
    key count: an overloaded filter has more false positives, but never false negatives. All of a key's bits fall in
    one word (Putze et al., 2007), so building the filter takes one aggregation and probing it takes one lookup.
    """
    if is_small_table(keys):
        return df.join(keys, keys.columns, "left_semi")
    num_keys = max(keys.count(), 1)
    target_words = min(num_keys * BITS_PER_KEY, 8 * max_bytes) / _WORD_BITS
    num_words = _PAGE_WORDS * max(ceil(target_words / _PAGE_WORDS), 1)
    num_probes = min(
        max(round(log(2) * num_words * _WORD_BITS / num_keys), 1), _MAX_PROBES
    )

    key_columns = [F.col(field.name).try_cast(field.dataType) for field in keys.schema]
    word_index = F.pmod(F.xxhash64(*key_columns), F.lit(num_words))
    mask = _probe_mask(F.xxhash64(F.lit(1), *key_columns), num_probes)
    word_masks = keys.select(word_index.alias("word"), mask.alias("bits"))
    pages = _pack_into_pages(
        word_masks.union(keys.sparkSession.range(num_words).select("id", F.lit(0)))
    )
    might_contain = (
        F.col("_words")[(word_index % _PAGE_WORDS).cast("int")].bitwiseAND(mask) == mask
    )
    return df.join(
        F.broadcast(pages),
        (F.floor(word_index / _PAGE_WORDS) == F.col("_page")) & might_contain,
        "left_semi",
    )


def _probe_mask(key_hash: Column, num_probes: int) -> Column:
    """Build a 64-bit mask with one bit set per probe, each selected by a six-bit slice of the hash."""
    positions = (
        F.shiftright(key_hash, 6 * probe).bitwiseAND(_WORD_BITS - 1).cast("int")
        for probe in range(num_probes)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in positions
        ),
    )


def _pack_into_pages(word_masks: DataFrame) -> DataFrame:
    """Pack the filter's words into arrays, since broadcasting one row per word would take several times the space."""
    words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    return words.groupBy(F.floor(F.col("word") / _PAGE_WORDS).alias("_page")).agg(
        sorted_words.alias("_words")
    )
