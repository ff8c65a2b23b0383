"""Near-duplicate detection using MinHash LSH with tensored banding."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folkscope.llm import arrays
from folkscope.llm.components import find_component_roots
from folkscope.llm.frames import (
    Keyed,
    skew_join_aggregate,
    map_batches,
    materialize,
    slice_text_batches,
)
from folkscope.llm.shingles import (
    PARITY_WORDS,
    TensoredBands,
    parity_sketches,
    shingle_sets,
)
from folkscope.operators.sizes import ensure_min_parallelism
from folkscope.operators.skew import grid_join
from folkscope.workspace import compute_with_cleanup

_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_SIGNATURE_SCHEMA = (
    "doc long, size long, digest_a long, digest_b long, halves array<long>"
)
_SHINGLE_SET_SCHEMA = "doc long, shingles array<long>, parity array<long>"


def near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``, which is true for
    exactly one row per component, the one with that id. Every match is verified on the full shingle sets. The false
    negative rate is ``miss_probability`` for a pair exactly at the threshold, and far lower for more similar pairs.

    1. Deduplicate documents with identical shingle sets, keeping one representative.
    2. Drop half keys that occur in only one document, and pair the rest to form the LSH bucket keys.
    3. Verify each bucket member against the bucket's most central member only.
    4. Run an exact similarity join, prefix-filtered on the rarest shingles, for members of a bucket that are still in
       different groups. Buckets are never capped or expanded into all pairs.

    A text that is null or has no words has no shingles and matches nothing, not even an identical row.
    Otherwise, identical rows are treated like any other duplicates. Null ids sort last, and ties on id are broken
    by a hash of the text.
    """
    if not 0 < threshold <= 1 or not 0 < miss_probability < 1 or shingle_words < 1:
        raise ValueError(
            "The threshold and miss probability lie between 0 and 1, and a shingle has a word or more."
        )
    bands = TensoredBands.for_threshold(threshold, miss_probability)
    similarity = Fraction(threshold).limit_denominator(10_000)
    keyed = Keyed.by(docs, id_column, F.xxhash64(text))
    texts = keyed.select(text=F.col(text))
    grouped = compute_with_cleanup(
        docs.sparkSession,
        partial(_assign_groups, texts, shingle_words, bands, similarity),
    )
    components = grouped.join(
        keyed.select(component_id=F.col(id_column)).withColumnRenamed("doc", "group"),
        "group",
    )
    is_kept = F.col("doc") == F.col("group")
    return keyed.finish(
        components.select(
            "doc",
            F.col("size").alias("n_shingles"),
            "component_id",
            is_kept.alias("kept"),
        )
    )


def _assign_groups(
    texts: DataFrame, shingle_words: int, bands: TensoredBands, similarity: Fraction
) -> DataFrame:
    """Materialize each ``doc`` with its shingle set ``size`` and its ``group``, the smallest key in its component."""
    signatures = materialize(
        map_batches(
            texts,
            partial(_compute_signatures, width=shingle_words, bands=bands),
            _SIGNATURE_SCHEMA,
        )
    )
    aggregates = [
        F.min("doc").alias("doc"),
        F.first("size").alias("size"),
        F.first("halves").alias("halves"),
    ]
    representatives = materialize(
        signatures.filter(F.col("size") > 0).groupBy(*_DIGEST_COLUMNS).agg(*aggregates)
    )

    followers = _bucket_followers(representatives)
    candidates = materialize(
        followers.select("doc", F.col("leader").alias("other")).distinct()
    )
    candidate_docs = candidates.select(
        F.explode(F.array("doc", "other")).alias("doc")
    ).distinct()
    candidate_texts = skew_join_aggregate(texts, candidate_docs, "doc", "left_semi")
    sets = materialize(
        map_batches(
            candidate_texts,
            partial(_compute_shingle_sets, width=shingle_words),
            _SHINGLE_SET_SCHEMA,
        )
    )

    initial_roots = find_component_roots(_verify_pairs(candidates, sets, similarity))
    unresolved = _find_unresolved_docs(followers, initial_roots)
    prefix_index = _build_prefix_index(sets.join(unresolved, "doc"), similarity)
    cross_group_edges = _verify_pairs(
        _generate_candidate_pairs(prefix_index, similarity), sets, similarity
    )
    final_roots = find_component_roots(cross_group_edges.select("group", "other_group"))

    assignments = signatures.join(
        representatives.select(*_DIGEST_COLUMNS, F.col("doc").alias("group")),
        _DIGEST_COLUMNS,
        "left",
    )
    grouped = _remap_groups(
        _remap_groups(
            assignments.withColumn("group", F.coalesce("group", "doc")), initial_roots
        ),
        final_roots,
    )
    return materialize(grouped.select("doc", "size", "group"))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], width: int, bands: TensoredBands
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        offsets, hashes = shingle_sets(batch["text"], width)
        digest = (
            arrays.segment_sums(terms.view(np.int64), offsets)
            for terms in (hashes, arrays.mix64(hashes))
        )
        half_keys = arrays.matrix_to_list_array(bands.half_keys(offsets, hashes))
        yield pa.record_batch(
            [batch["doc"], np.diff(offsets), *digest, half_keys],
            ["doc", "size", *_DIGEST_COLUMNS, "halves"],
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        offsets, hashes = shingle_sets(batch["text"], width)
        shingles = arrays.to_list_array(offsets, hashes.view(np.int64))
        parity = arrays.matrix_to_list_array(parity_sketches(offsets, hashes))
        yield pa.record_batch(
            {"doc": batch["doc"], "shingles": shingles, "parity": parity}
        )


def _bucket_followers(representatives: DataFrame) -> DataFrame:
    """Return ``bucket, members, leader, doc`` for every member of an LSH bucket except its leader.

    The leader is the member with the most frequent half keys. Among variants of a text, it is the one closest to all
    the others, so it yields the most verified matches and leads most of their buckets.
    """
    half_keys = representatives.select("doc", "size", F.explode("halves").alias("half"))
    shared_keys = skew_join_aggregate(
        half_keys, half_keys.groupBy("half").count().filter(F.col("count") > 1), "half"
    )
    first_halves, second_halves = (
        F.collect_list(F.when(F.col("half").bitwiseAND(1) == bit, F.col("half")))
        for bit in (0, 1)
    )
    centrality = F.sum(
        F.round(1_000 * F.log("count")).cast("long")
    ) * 2**32 - F.first("size")
    doc_keys = shared_keys.groupBy("doc").agg(
        first_halves.alias("first"),
        second_halves.alias("second"),
        centrality.alias("centrality"),
    )
    entries = (
        materialize(doc_keys.filter((F.size("first") > 0) & (F.size("second") > 0)))
        .withColumn("first", F.explode("first"))
        .withColumn("second", F.explode("second"))
        .select(F.xxhash64("first", "second").alias("bucket"), "doc", "centrality")
    )
    leader = F.min_by("doc", F.struct(-F.col("centrality"), "doc"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), leader.alias("leader")
    )
    members = skew_join_aggregate(
        entries.drop("centrality"), buckets.filter(F.col("members") > 1), "bucket"
    )
    return materialize(members.filter(F.col("doc") != F.col("leader")))


def _verify_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the ``pairs`` whose ``doc`` and ``other`` meet the Jaccard threshold on their full shingle sets."""
    with_sets = pairs.join(sets, "doc").join(
        sets.drop("parity").toDF("other", "other_shingles"), "other"
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return with_sets.filter(_is_similar(overlap, total_size, similarity)).select(
        *pairs.columns
    )


def _is_similar(overlap: Column, total_size: Column, similarity: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (
        overlap * (similarity.denominator + similarity.numerator)
        >= total_size * similarity.numerator
    )


def _remap_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``group`` with its component root, if it has one."""
    joined = rows.join(roots.toDF("group", "root"), "group", "left")
    return joined.withColumn("group", F.coalesce("root", "group")).drop("root")


def _has_multiple_groups(group_column: str = "group") -> Column:
    return (F.min(group_column) < F.max(group_column)).alias("mixed")


def _find_unresolved_docs(followers: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``doc, group, group_size`` for followers that share a bucket with a follower from another group."""
    large_bucket_members = followers.filter(F.col("members") > 2).select(
        "bucket", "doc", F.col("doc").alias("group")
    )
    grouped = _remap_groups(large_bucket_members, roots)
    mixed_buckets = (
        grouped.groupBy("bucket").agg(_has_multiple_groups()).filter("mixed")
    )
    docs = materialize(
        skew_join_aggregate(grouped, mixed_buckets, "bucket", "left_semi")
        .drop("bucket")
        .distinct()
    )
    return skew_join_aggregate(
        docs, docs.groupBy("group").agg(F.count("*").alias("group_size")), "group"
    )


def _build_prefix_index(docs: DataFrame, similarity: Fraction) -> DataFrame:
    """Index each ``shingle`` that could be the rarest one its ``holder`` shares with a match in another group.

    The overlap of two sets cannot exceed the length of either suffix starting at their rarest common shingle, which
    bounds the size of a matching set (prefix filtering, Xiao et al., 2008). Shingles that occur in only one group are
    ordered as the rarest, so documents that share only boilerplate are pruned before those shingles are reached.
    """
    size = F.size("shingles").cast("long")
    postings = docs.select(
        "doc", "group", size.alias("size"), F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n"), _has_multiple_groups()
    )
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy("doc").orderBy(F.desc("n"), "shingle"))
        .cast("long")
    )
    max_total_size = F.floor(
        suffix_length
        * (similarity.denominator + similarity.numerator)
        / similarity.numerator
    )
    return materialize(
        skew_join_aggregate(postings, shingle_stats.filter("mixed"), "shingle")
        .withColumns(
            {"left": suffix_length, "largest_partner": max_total_size - F.col("size")}
        )
        .filter(
            F.col("left") * similarity.denominator
            >= F.col("size") * similarity.numerator
        )
        .join(docs.select("doc", "group_size", "parity"), "doc")
        .select(
            "shingle",
            "group_size",
            F.struct("doc", "group", "size", "largest_partner", "parity").alias(
                "holder"
            ),
        )
    )


def _generate_candidate_pairs(
    prefix_index: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return cross-group candidates as ``doc, group, other, other_group``, a superset of the matching pairs.

    For each shingle, members of the largest group are excluded from the probe side of the join, so they are never
    compared with each other. Pairs are pruned by set size and by parity sketch.
    """
    left, right = F.col("holder"), F.col("partner")
    shingle_bounds = prefix_index.groupBy("shingle").agg(
        F.min(left["size"]).alias("smallest_size"),
        F.max(left["largest_partner"]).alias("widest_limit"),
        F.max_by(left["group"], "group_size").alias("largest_group"),
        _has_multiple_groups("holder.group"),
    )
    can_match = (left["largest_partner"] >= F.col("smallest_size")) & (
        left["size"] <= F.col("widest_limit")
    )
    pruned_index = materialize(
        skew_join_aggregate(
            prefix_index, shingle_bounds.filter("mixed"), "shingle"
        ).filter(can_match)
    )
    probe_side = pruned_index.filter(left["group"] != F.col("largest_group")).select(
        "shingle", "largest_group", left
    )

    is_canonical_order = (right["group"] == F.col("largest_group")) | (
        right["group"] < left["group"]
    )
    size_filter = (right["size"] <= left["largest_partner"]) & (
        left["size"] <= right["largest_partner"]
    )
    hamming_distance = sum(
        F.bit_count(left["parity"][word].bitwiseXOR(right["parity"][word]))
        for word in range(PARITY_WORDS)
    )
    parity_filter = _is_similar(
        (left["size"] + right["size"] - hamming_distance) / 2,
        left["size"] + right["size"],
        similarity,
    )
    lookup_side = pruned_index.select("shingle", left.alias("partner"))
    pairs = grid_join(
        ensure_min_parallelism(probe_side), lookup_side, ["shingle"]
    ).filter(is_canonical_order & size_filter & parity_filter)
    pair_ids = pairs.select(left["doc"], left["group"], right["doc"], right["group"])
    return materialize(pair_ids.toDF("doc", "group", "other", "other_group").distinct())
