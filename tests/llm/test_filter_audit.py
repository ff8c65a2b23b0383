import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from folkscope.llm import queries
from folkscope.llm.filter_audit import audit_filters, flag_duplicates, removal_steps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    make_docs_from_texts,
    generate_text,
    split_words,
)


def run_filter_permutations(data_dir: str) -> list[tuple]:
    """Compute the expected audit rows by applying the five filters sequentially in every possible order."""
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    quality_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[name] == 1}
        for name in ("quality", "toxic")
    )
    ids_by_text = defaultdict(list)
    docs_by_source = defaultdict(list)
    for doc in docs:
        ids_by_text[doc["text"] or ""].append(doc["doc_id"])
    for doc in docs:
        text = doc["text"] or ""
        words = split_words(doc["text"])
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(set("#$%&*|") & set(text)),
            "E": min(ids_by_text[text]) < doc["doc_id"],
        }
        docs_by_source[doc["source"] or ""].append(
            (doc["doc_id"], {name for name in failed if failed[name]})
        )

    rows, shapley = [], Counter()
    for source, source_docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failures in remaining if name in failures]
                remaining = [entry for entry in remaining if name not in entry[1]]
                failing = [failures for _, failures in source_docs if name in failures]
                losses = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                    *losses,
                )
                rows.append((source, "".join(order), step, *counts, name))
                shapley[source, name] += len(removed)
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in rows)


def test_audit_matches_brute_force_on_sample_data(spark, medium_tables):
    assert sorted(
        map(tuple, queries.filter_interactions(spark, medium_tables).collect())
    ) == run_filter_permutations(medium_tables)


def test_audit_matches_brute_force_on_edge_cases_and_skewed_duplicates(
    spark, as_if_large, rng, tmp_path
):
    unique_words = [f"w{i}" for i in range(65)]
    borderline = [" ".join(unique_words[:count]) for count in (49, 50)] + [
        "A" + "😀" * count for count in (18, 19)
    ]
    borderline += [
        " ".join(unique_words[:count] + ["w0"] * (100 - count)) for count in (64, 65)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *borderline,
        "Ä" * 9,
        "a|b",
        "Copy",
        generate_text(rng, 200_000),
        *["copy"] * 40,
    ]
    docs = [
        {"doc_id": n, "text": text, "source": [None, "", "web"][n % 3]}
        for n, text in enumerate(texts)
    ]
    docs = [
        {**doc, "words": 1, "A": "mine", "digest": 2, "quality": 1}
        for doc in [*docs, docs[0], docs[-1]]
    ]
    labels = [
        {"doc_id": n, "quality": rng.choice([0, 1, None]), "toxic": n % 2}
        for n in [*range(-3, 40), 5, 6]
    ]
    for name, rows in (("documents", docs), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert sorted(
        map(tuple, queries.filter_interactions(spark, str(tmp_path)).collect())
    ) == run_filter_permutations(tmp_path)


def test_removal_steps_returns_first_failing_step():
    failure_masks = np.array([[0, 0, 0], [0, 1, 1], [1, 0, 0]], bool)
    positions = np.array([[0, 1, 2], [2, 1, 0], [1, 2, 0]], np.int8)
    assert removal_steps(failure_masks, positions).tolist() == [
        [3, 3, 3],
        [1, 0, 0],
        [0, 2, 1],
    ]


def test_handles_custom_filters_null_conditions_losses_and_column_collisions(spark):
    docs = make_docs_from_texts(
        spark, ["a", "bb!", "!", "long enough", None]
    ).withColumns({"part": F.lit(1), "mask": F.lit(2)})
    failures = {"short": F.length("text") < 3, "loud": F.col("text").contains("!")}
    report = audit_filters(docs, failures, losses={"characters lost": F.length("text")})
    assert report.columns[-1] == "characters lost"
    assert sort_rows(report.collect()) == [
        ("", "loud,short", 1, "loud", 3, 2, 0, 1, 3, 4),
        ("", "loud,short", 2, "short", 2, 1, 1, 1, 3, 1),
        ("", "short,loud", 1, "short", 3, 2, 0, 1, 3, 2),
        ("", "short,loud", 2, "loud", 2, 1, 1, 1, 3, 3),
    ]


def test_costs_match_brute_force(spark, rng):
    texts = [
        None,
        "",
        *(generate_text(rng, rng.randint(1, 6), "ab!") for _ in range(80)),
    ]
    docs = make_docs_from_texts(spark, texts).withColumns(
        {"cost": F.lit("mine"), "half": F.col("doc_id") % 2}
    )
    banned_substrings = {"twin": "aa", "copy": "aa", "loud": "!!", "model": "bab"}
    failures = {
        name: F.col("text").contains(substring)
        for name, substring in banned_substrings.items()
    }
    costs = {"model": F.length("text"), "loud": 1, "copy": 3, "twin": 3}
    report = audit_filters(
        docs, failures, part="half", losses={"a.b": F.lit(1)}, costs=costs
    )

    def compute_step_costs(order: tuple, remaining: list[str]) -> list[int]:
        step_costs = []
        for name in order:
            step_costs.append(
                sum(len(text) if name == "model" else costs[name] for text in remaining)
            )
            remaining = [
                text for text in remaining if banned_substrings[name] not in text
            ]
        return step_costs

    expected = []
    for half in (0, 1):
        costs_by_order = {
            order: compute_step_costs(order, [text or "" for text in texts[half::2]])
            for order in permutations(banned_substrings)
        }
        for order, step_costs in costs_by_order.items():
            rank = 1 + sum(
                sum(other) < sum(step_costs) for other in costs_by_order.values()
            )
            expected += [
                (str(half), ",".join(order), step, cost, rank)
                for step, cost in enumerate(step_costs, 1)
            ]
    assert sort_rows(
        report.select("part", "filter_order", "step", "cost", "cost_rank").collect()
    ) == sort_rows(expected)
    assert report.filter("`a.b` != removed").isEmpty()


def test_rejects_missing_costs_and_reserved_loss_names(spark):
    docs = make_docs_from_texts(spark, ["a"])
    failures = {"any": F.lit(True)}
    with pytest.raises(ValueError, match="cost for each"):
        audit_filters(docs, failures, costs={"other": 1})
    for name in ("Kept", "cost"):
        with pytest.raises(ValueError, match=name):
            audit_filters(docs, failures, losses={name: F.lit(1)}, costs={"any": 1})


def test_flags_only_duplicates_with_larger_id(spark):
    expected = [(1, "a", False)] * 2 + [
        (2, "a", True),
        (None, "a", False),
        (3, None, False),
        (4, None, False),
    ]
    docs = make_corpus_df(spark, expected).withColumn("later_copy", F.lit("old"))
    assert sort_rows(flag_duplicates(docs, "text").collect()) == sort_rows(expected)


def test_handles_empty_input_and_rejects_empty_filters(spark):
    assert (
        audit_filters(make_docs_from_texts(spark, []), {"any": F.lit(True)}).collect()
        == []
    )
    with pytest.raises(ValueError, match="filter"):
        audit_filters(make_docs_from_texts(spark, ["a"]), {})
