import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folkscope.llm import queries
from folkscope.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.frames import get_physical_plan
from tests.llm.corpus import ROWS, make_corpus_df

SOURCE_DOCS_SCHEMA = ROWS.append(pa.field("source", pa.string()))


def reference_quantile(probability, mean):
    cdf, count = 0.0, -1
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_reference_for_extreme_means(spark):
    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.9, 1 - 1e-7)
        for mean in (1e-6, 0.3, 1.0, 17.5, 5_000.0)
    ]
    df = make_corpus_df(
        spark, cases, pa.schema({"p": pa.float64(), "mean": pa.float64()})
    )
    for p, mean, count in df.withColumn(
        "count", poisson_quantile(F.col("p"), F.col("mean"))
    ).collect():
        assert count == reference_quantile(p, mean)


def test_mix_matches_source_weights_and_order_is_independent_of_partitioning(spark):
    docs = make_corpus_df(
        spark,
        [(i, "x" * 10, "hot" if i % 10 else "rare") for i in range(6_000)],
        SOURCE_DOCS_SCHEMA,
    )
    rates = compute_sampling_rates(
        docs, {"hot": 1, "rare": 3, "absent": 5}, budget=80_000
    )
    mixed = mix_sources(docs, rates).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"hot": 2_000, "rare": 6_000}, rel=0.07
    )
    assert sum(row.source == "hot" for row in mixed[:1_000]) == pytest.approx(
        250, abs=50
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < 40
    assert mix_sources(docs.repartition(5), rates).collect() == mixed
    assert mix_sources(docs, rates, seed=1).collect() != mixed


def test_mix_is_sorted_across_balanced_partitions_without_range_partitioning(spark):
    docs = make_corpus_df(
        spark, [(i, "x", "only") for i in range(7_000)], SOURCE_DOCS_SCHEMA
    )
    mixed_df = mix_sources(docs, compute_sampling_rates(docs), partitions=7)
    keys, partition_ids = zip(
        *mixed_df.select("shuffle_key", F.spark_partition_id()).collect()
    )
    assert list(keys) == sorted(keys)
    assert Counter(partition_ids) == pytest.approx(
        dict.fromkeys(range(7), 1_000), rel=0.12
    )
    assert "rangepartitioning" not in get_physical_plan(mixed_df)


def test_handles_edge_cases_and_column_collisions(spark):
    rows = [
        (None, "no id", "a"),
        (1, None, "a"),
        (2, "y" * 200_000, None),
        (3, "twice", "a"),
        (3, "twice", "a"),
    ]
    docs = make_corpus_df(
        spark, [*rows, (4, "", "sizeless"), (5, "unwanted", "b")], SOURCE_DOCS_SCHEMA
    )
    docs = docs.withColumns({"rate": F.lit("mine"), "copy": F.lit("old")})
    size = F.least(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    mixed = mix_sources(
        docs,
        compute_sampling_rates(
            docs, {"a": 3, None: 1, "sizeless": 9}, budget=80, size=size
        ),
    ).collect()
    assert {row.doc_id for row in mixed} == {None, 1, 2, 3} and {
        row.rate for row in mixed
    } == {"mine"}
    assert set(Counter(row["copy"] for row in mixed if row.doc_id == 3).values()) == {2}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = make_corpus_df(spark, [], SOURCE_DOCS_SCHEMA)
    assert mix_sources(empty_df, compute_sampling_rates(empty_df)).collect() == []
    assert mix_sources(empty_df, compute_sampling_rates(empty_df, {})).collect() == []
    with pytest.raises(ValueError):
        compute_sampling_rates(empty_df, {"a": -1})


def test_mix_preserves_approximate_row_count_on_sample_data(
    spark, medium_tables, sample_texts
):
    mixed = queries.source_mix(spark, medium_tables).collect()
    assert len(mixed) == pytest.approx(len(sample_texts), rel=0.15)
    assert all(row.text == sample_texts[row.doc_id] for row in mixed)


def test_rates_and_copy_counts_match_reference_on_sample_data(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet")
    rows = docs.withColumn("draw", F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    source_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += len(row.text)
    total_weight = sum(map(math.sqrt, source_sizes.values()))
    rates = {
        source: source_sizes.total() / math.sqrt(size) / total_weight
        for source, size in source_sizes.items()
    }
    assert {
        row.source: row.rate for row in compute_sampling_rates(docs).collect()
    } == pytest.approx(rates)
    copy_counts = {
        row.doc_id: reference_quantile(row.draw % 2**64 / 2**64, rates[row.source])
        for row in rows
    }
    assert Counter(
        row.doc_id for row in queries.source_mix(spark, medium_tables).collect()
    ) == Counter(copy_counts)
