"""Tests for reading one CSV file in parallel splits. All data is synthetic; some files are intentionally malformed."""

import csv
import gzip
import io
import random

import pytest

from folkscope.sources import review_csv
from folkscope.sources.split_csv import read_split_csv
from tests.frames import (
    make_df,
    largest_partition_share,
    collect_sorted_rows,
    measure_shuffle_bytes,
)

SCHEMA = "n int, title string, text string"
CHARACTERS = ',""\\\r\n\n\t\0 #aя￿\N{LINE SEPARATOR}\N{GRINNING FACE}'


def make_edge_case_rows(count: int, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (n, *("".join(rng.choices(CHARACTERS, k=rng.randint(1, 12))) for _ in "ab"))
        for n in range(count)
    ]


def to_csv_bytes(rows: list[tuple], line_end: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("n", "title", "text"), *rows]
    )
    return buffer.getvalue().encode()


@pytest.fixture
def split_every(configure):
    def set_split_size(size: int) -> None:
        configure("spark.sql.files.maxPartitionBytes", size)
        configure("spark.sql.files.maxPartitionNum", 8)
        configure("spark.sql.files.openCostInBytes", 0)

    return set_split_size


def read(spark, configure, path):
    """Read the CSV and return sorted rows, resetting the split size so the staged data is not read in tiny splits."""
    df = read_split_csv(spark, str(path), SCHEMA)
    configure("spark.sql.files.maxPartitionBytes", 2**27)
    return collect_sorted_rows(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_handles_split_boundary_at_any_byte_of_a_record(
    spark, configure, split_every, tmp_path, line_end
):
    text_fields = ('"a"\r\n\n', '\n",\rя')
    split_size = 101
    rows = [(100 + n, *text_fields) for n in range(split_size + 1)]
    (tmp_path / "data.csv").write_bytes(to_csv_bytes(rows, line_end))
    # With fixed-length records and a prime split size, split boundaries hit every byte offset within a record.
    split_every(split_size)
    assert read(spark, configure, tmp_path / "data.csv") == rows


def test_reads_special_characters_long_records_and_mixed_file_types(
    spark, configure, split_every, tmp_path
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    long_rows = [(-1, "x" * 3_000, 'a "line"\n' * 500), (-2, "\n" * 2_000, None)]
    parts = [
        make_edge_case_rows(400) + long_rows + make_edge_case_rows(50, 2),
        make_edge_case_rows(30, 3),
        make_edge_case_rows(30, 4),
    ]
    (tmp_path / "a.csv").write_bytes(to_csv_bytes(parts[0]).removesuffix(b"\r\n"))
    (tmp_path / "b c.csv").write_bytes(
        "\N{ZERO WIDTH NO-BREAK SPACE}".encode()
        + to_csv_bytes(parts[1])
        + b'\r\n\n7,"",\n'
    )
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(to_csv_bytes(parts[2])))
    (tmp_path / "header.csv").write_bytes(to_csv_bytes([]))
    (tmp_path / "empty.csv").touch()
    split_every(500)
    assert read(spark, configure, tmp_path) == collect_sorted_rows(
        make_df(spark, SCHEMA, [*sum(parts, []), (7, "", None)])
    )


def test_reads_large_file_in_parallel_with_minimal_shuffle(spark, configure, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, None, "", f'{rng.randbytes(100).hex()}\n"{rng.randbytes(100).hex()}"', 1)
        for n in range(10_000)
    ]
    review_csv.write_reviews(
        make_df(spark, review_csv.EXPORTED_REVIEWS_SCHEMA, rows).coalesce(1),
        str(tmp_path / "saved"),
    )
    configure("spark.sql.files.maxPartitionBytes", 2**19)
    loaded_dfs = []

    def load_reviews() -> None:
        loaded_dfs.append(
            review_csv.read_reviews(
                spark, str(tmp_path / "saved"), review_csv.EXPORTED_REVIEWS_SCHEMA
            )
        )

    assert measure_shuffle_bytes(spark, load_reviews) < 20_000
    assert (
        collect_sorted_rows(*loaded_dfs) == rows
        and largest_partition_share(*loaded_dfs) < 0.2
    )


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("n,text,title\n1,a,b\n", "CSV header"),
        ('n,title,text\n1,a,"cut short\n', "has no partner"),
        ('n,title,text\n1,a,5" disk\n3" disk\n', "Malformed CSV record"),
        ("n,title,text\n1,a\n", "Malformed CSV record"),
        ('n,title,text\n1,a,b,"c"d\n', "Malformed CSV record"),
    ],
)
def test_rejects_malformed_file(spark, tmp_path, content, complaint):
    (tmp_path / "data.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_split_csv(spark, str(tmp_path / "data.csv"), SCHEMA)
