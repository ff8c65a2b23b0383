"""Check that corpus queries with a SQL equivalent return the same schema and rows as DuckDB."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from folkscope.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

REFERENCE_SQL = {
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.filter_interactions: queries_sql.FILTER_INTERACTIONS,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}


@pytest.fixture
def odd_corpus(rng, tmp_path):
    long_passage = generate_text(rng, 35)
    short_passage = generate_text(rng, 34)
    overlapping_texts = [
        f"{marker}< {passage} >{marker}"
        for passage in (long_passage, short_passage)
        for marker in "xy"
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        "again " * 60,
        "AGAIN " * 60,
        "É|a",
        "é|A",
        "é|a",
        generate_text(rng, 5_000),
    ]
    docs = [
        {"doc_id": n - 3, "text": text, "source": [None, "", "web"][n % 3]}
        for n, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": n, "quality": rng.choice([0, 1, None]), "toxic": n % 2}
        for n in range(40)
    ]
    for table_name, rows in (("documents", docs), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table_name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("corpus", ["small_tables", "odd_corpus"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)
