"""Queries that run each corpus operator on a full table from an input folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folkscope.llm import inputs
from folkscope.llm.alignment import count_links, score_alignments
from folkscope.llm.exact_copies import ascii_lower, exact_duplicate_groups
from folkscope.llm.filter_audit import audit_filters, flag_duplicates
from folkscope.llm.frames import materialize
from folkscope.llm.language import LanguageModel, identify_languages
from folkscope.llm.minhash import near_duplicate_groups
from folkscope.llm.mixing import mix_sources, compute_sampling_rates
from folkscope.llm.neighbors import VectorIndex
from folkscope.llm.packing import BestFitPacker, pack_documents
from folkscope.llm.pii import PiiModel, find_personal_data
from folkscope.llm.pii_examples import generate_labeled_examples
from folkscope.llm.quality import QualityModel, score_quality
from folkscope.llm.substrings import remove_repeated_passages
from folkscope.llm.suffixes import remove_repeated_bytes
from folkscope.llm.tokenizer_pair import TokenizerPair
from folkscope.llm.tokens import TokenLookup, count_tokens

CONTEXT_TOKENS = 1024


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample and shuffle the corpus to about the same size, weighting each source by the square root of its size."""
    docs = inputs.read_documents(spark, folder)
    return mix_sources(docs, compute_sampling_rates(docs, temperature=2.0))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and a model trained on ``labels``."""
    docs = inputs.read_documents(spark, folder).select("doc_id", "text")
    return score_quality(
        docs, QualityModel.fit(docs, inputs.read_labels(spark, folder))
    ).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that fall in a repeated 35-word window, and hash the remaining text."""
    cleaned_df = remove_repeated_passages(
        inputs.read_documents(spark, folder).select("doc_id", "text"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The 20% of documents flagged ``held_out`` are excluded from training."""
    docs = inputs.read_documents(spark, folder).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    predictions_df = identify_languages(
        docs, LanguageModel.fit(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Search for the five nearest neighbors of each embedding whose id is divisible by 50."""
    vectors = inputs.read_embeddings(spark, folder)
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans confirmed by format alone."""
    pii_df = find_personal_data(
        inputs.read_documents(spark, folder),
        PiiModel.fit(generate_labeled_examples(spark)),
    )
    confirmed_spans = F.filter("pii_spans", lambda span: span["proven"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(confirmed_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(confirmed_spans), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = inputs.read_documents(spark, folder)
    counts_df = count_tokens(
        docs, TokenLookup.build(docs, inputs.resolve_tokenizer_path(tokenizer))
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes that fall in any occurrence of a repeated 200-byte substring, and hash the rest."""
    docs = inputs.read_documents(spark, folder).select("doc_id", "text")
    return remove_repeated_bytes(docs, length=200, keep_first=False).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        inputs.read_documents(spark, folder).select("doc_id", "text"), threshold=0.85
    ).drop("text")


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    docs = inputs.read_documents(spark, folder)
    lookup = TokenLookup.build(
        docs, inputs.resolve_tokenizer_path(tokenizer), with_ids=True
    )
    return pack_documents(docs, lookup, BestFitPacker(CONTEXT_TOKENS)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five filters remove per source and filter order, including counts of good and toxic documents.

    A document fails A if it has under 50 words, B if under 65% of them are distinct, C if over 5% of its characters
    are A-Z, D if it contains any of ``#$%&*|``, and E if a smaller id has the same text. Null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    split_words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")
    flags_df = inputs.read_documents(spark, folder).select(
        "doc_id", "source", "text", split_words.alias("words")
    )
    flags_df = flags_df.select(
        "doc_id",
        "source",
        (F.size(words) < 50).alias("A"),
        (
            100 * F.size(F.array_distinct(words)).cast("long")
            < 65 * F.size(words).cast("long")
        ).alias("B"),
        (
            100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
            > 5 * F.length(text).cast("long")
        ).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    label_aggs = (
        F.bool_or(F.col(label) == 1).alias(label) for label in ("quality", "toxic")
    )
    labels_df = inputs.read_labels(spark, folder).groupBy("doc_id").agg(*label_aggs)
    all_flags_df = flag_duplicates(materialize(flags_df), "digest").withColumnRenamed(
        "later_copy", "E"
    )
    losses = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    failures = {name: F.col(name) for name in "ABCDE"}
    report_df = audit_filters(
        all_flags_df.join(labels_df, "doc_id", "left"),
        failures,
        part="source",
        losses=losses,
        separator="",
    )
    metric_columns = "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    return report_df.select("part", "filter_order", "step", *metric_columns, "filter")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit("")).cast("binary")), 256)
    docs = inputs.read_documents(spark, folder).select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    groups_df = exact_duplicate_groups(
        docs, ignore_ascii_case=True, keep_largest_id=True
    )
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_alignment(
    spark: SparkSession,
    folder: str,
    tokenizer: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers, score its links by frequency, and hash its groups."""
    docs = inputs.read_documents(spark, folder).select("doc_id", "text")
    tokenizer_paths = inputs.resolve_tokenizer_path(
        tokenizer
    ), inputs.resolve_tokenizer_path(piece_model, inputs.DEFAULT_PIECE_MODEL)
    tokenizer_pair = TokenizerPair.load(*tokenizer_paths)

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    scored_df = score_alignments(
        docs, tokenizer_pair, count_links(docs, tokenizer_pair), keep=hash_groups
    )
    return scored_df.withColumnRenamed("groups", "groups_sha256")
