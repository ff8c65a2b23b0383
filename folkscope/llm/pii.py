"""PII detection and redaction: regex generators produce candidate spans, and boosted trees classify them.

Candidate generation, scoring and redaction are row-level built-in expressions, so they need no Python on the
executors and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folkscope.llm.boosting import BoostedTrees
from folkscope.llm.calibration import Calibration
from folkscope.llm.expressions import let, prefix_scan
from folkscope.llm.frames import temp_column_name
from folkscope.llm.pii_candidates import PII_KINDS, describe, generate_candidates

# One of this many folds of annotated texts is held out from training, for calibration and threshold selection.
CALIBRATION_FOLDS = 4
THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree classifier, its calibration, and the per-kind probability thresholds a candidate must exceed."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        *,
        max_candidates: int = 20_000,
        min_precision: float = 0.95,
    ) -> "PiiModel":
        """Train on rows of ``text`` and ground-truth ``spans``, an array of ``kind, start, end`` in code points.

        At most ``max_candidates`` unproven candidates are sampled by hash and collected. A candidate is positive if it
        exactly matches a ground-truth span. Each kind gets the lowest threshold at which its held-out candidates reach
        ``min_precision``. If there is a ``template`` column, rows that share a template are held out together to
        prevent leakage. Null texts and spans count as empty. With no training examples, the model accepts nothing.
        """
        split_key = F.concat_ws(
            "", "template" if "template" in annotated.columns else "text"
        )
        texts = annotated.select(
            _sanitize_text(F.col("text")).alias("text"),
            "spans",
            split_key.alias("origin"),
        )
        candidate = F.col("found")

        def matches_candidate(span: Column) -> Column:
            return (
                (span["kind"] == candidate["kind"])
                & (span["start"] == _start(candidate))
                & (span["end"] == candidate["end"])
            )

        examples = (
            texts.withColumn("found", F.explode(generate_candidates(F.col("text"))))
            .filter(~candidate["proven"])
            .select(
                F.xxhash64("text", "found").alias("draw"),
                F.crc32("origin") % CALIBRATION_FOLDS == 0,
                candidate["kind"],
                describe(candidate),
                F.coalesce(F.exists("spans", matches_candidate), F.lit(False)),
            )
        )
        sample = examples.orderBy("draw").limit(max_candidates).collect()
        if not sample:
            return cls(
                BoostedTrees((0.0,)), Calibration(), dict.fromkeys(PII_KINDS, 1.0)
            )
        _, is_holdout, kinds, features, labels = map(np.array, zip(*sample))

        trees = BoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
        calibration = Calibration.fit(
            trees.margins(features[is_holdout]), labels[is_holdout]
        )
        probabilities = calibration(trees.margins(features))

        def meets_min_precision(kind: str, threshold: float) -> bool:
            accepted_labels = labels[
                is_holdout & (kinds == kind) & (probabilities > threshold)
            ]
            return accepted_labels.sum() >= min_precision * len(accepted_labels)

        thresholds = {
            kind: next((t for t in THRESHOLDS if meets_min_precision(kind, t)), 1.0)
            for kind in PII_KINDS
        }
        return cls(trees, calibration, thresholds)

    def probability_sql(self, features: str) -> str:
        """Return a SQL expression for the calibrated probability, given the SQL array expression ``features``."""
        logit = f"{self.calibration.slope!r}D * {self.trees.sql(features)} + {self.calibration.intercept!r}D"
        return f"1 / (1 + exp(-({logit})))"


def find_personal_data(
    docs: DataFrame, model: PiiModel, *, text: str = "text"
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, in which each span is replaced by a tag such as ``[EMAIL]``.

    A span has ``start`` and ``end`` in code points, end exclusive, a ``kind``, ``proven`` and a ``probability``.
    Spans are sorted by start, then by kind in ``PII_KINDS`` order. Proven spans pass rule-based validation: e-mail
    addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers. They are always kept, even if
    they overlap. Any other candidate is kept if the model accepts it and no other span contains it; of two with the
    same offsets, the more probable is kept. Overlapping spans are redacted together, using the tag of the first.

    A null text has no spans and stays null, and duplicate rows get the same result. Invalid UTF-8 bytes are
    read as U+FFFD.
    """
    sanitized_col = temp_column_name()
    spans_col = temp_column_name()

    def add_features(candidate: Column) -> Column:
        return candidate.withField(
            "features", F.when(~candidate["proven"], describe(candidate))
        )

    probability = f"if(found.proven, 1D, {model.probability_sql('found.features')})"
    scored = F.expr(
        f"transform({spans_col}, found -> struct(found, {probability} AS probability))"
    )
    redacted = F.when(
        F.size(spans_col) > 0, _redact_spans(F.col(sanitized_col), F.col(spans_col))
    )
    return (
        docs.withColumn(sanitized_col, _sanitize_text(F.col(text)))
        .withColumn(
            spans_col,
            F.transform(generate_candidates(F.col(sanitized_col)), add_features),
        )
        .withColumn(spans_col, _select_spans(scored, model.thresholds))
        .withColumns(
            {
                "pii_spans": _format_spans(F.col(spans_col)),
                "redacted_text": redacted.otherwise(F.col(text)),
            }
        )
        .drop(sanitized_col, spans_col)
    )


def _sanitize_text(text: Column) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _start(candidate: Column) -> Column:
    return candidate["end"] - F.length(candidate["value"])


def _select_spans(scored: Column, thresholds: dict[str, float]) -> Column:
    """Return the accepted candidates that are proven or not nested in another, sorted by start, then longest first."""
    threshold_map = F.create_map(
        *(F.lit(item) for pair in thresholds.items() for item in pair)
    )
    accepted = F.filter(
        scored,
        lambda c: c["found"]["proven"]
        | (c["probability"] > threshold_map[c["found"]["kind"]]),
    )

    def to_span(scored_candidate: Column) -> Column:
        candidate = scored_candidate["found"]
        return F.struct(
            _start(candidate).alias("start"),
            F.struct(
                -candidate["end"],
                ~candidate["proven"],
                -scored_candidate["probability"],
            ).alias("precedence"),
            *(
                candidate[field].alias(field)
                for field in ("kind", "end", "proven", "byte_end")
            ),
            (candidate["byte_end"] - F.octet_length(candidate["value"])).alias(
                "byte_start"
            ),
            scored_candidate["probability"].alias("probability"),
        )

    def drop_nested(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["proven"] | (span["byte_end"] > max_ends[i])
        )

    sorted_spans = F.sort_array(F.transform(accepted, to_span))
    return let(
        sorted_spans,
        lambda spans: let(
            _running_max_ends(spans), lambda max_ends: drop_nested(spans, max_ends)
        ),
    )


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum ``byte_end`` before each span (0 for the first), followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["byte_end"], F.greatest))


def _format_spans(spans: Column) -> Column:
    def to_sortable(span: Column) -> Column:
        fields = (
            span[field].alias(field)
            for field in ("end", "kind", "proven", "probability")
        )
        kind_order = F.array_position(F.lit(list(PII_KINDS)), span["kind"])
        return F.struct(
            span["start"].alias("start"), kind_order.alias("kind_order"), *fields
        )

    return F.transform(
        F.sort_array(F.transform(spans, to_sortable)),
        lambda span: span.dropFields("kind_order"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Slices by byte offset, since a code point offset requires scanning all prior text."""

    def replace_spans(text_bytes: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = span["byte_start"] - max_ends[i]
            prefix = F.substr(text_bytes, max_ends[i] + 1, gap).cast("string")
            return F.when(
                gap >= 0,
                F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        tail = F.substr(text_bytes, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            _running_max_ends(spans),
            lambda max_ends: replace_spans(text_bytes, max_ends),
        ),
    )
