"""Edge-case texts and helpers for building test tables whose column names conflict with those the operators use."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

# Synthetic test data, some of it deliberately malformed.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words ",
    "the same five words here",
    "the same five words here",
    "It's we'll they're I'M don't 'tis ''s 'll'd",
    "tabs\tand\n\n\nlines \n ends  ",
    "İstanbul ΟΔΟΣ straße é ́x ﬁ Ⅷ ½ ٣",
    "no break em　wide\x85next\x1cfile﻿mark\0nul",
    "日本語のテキスト 👩‍👩‍👧 𝔘𝔫𝔦",
    "a<|endoftext|> b <|endoftext|><|startoftext|>c <|endoftext <|ENDOFTEXT|>",
    "a" * 5001 + " " + "ab" * 3000 + " " * 700 + "9" * 900,
    " ".join(f"w{i * i % 9973}" for i in range(80_000)),
]
CONFLICTING_COLUMNS = [
    "id",
    "size",
    "score",
    "found",
    "coded",
    "quota",
    "listed",
    "redacted",
    "fingerprint",
    "key",
    "odd.name",
]


def make_documents_table(
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    sources: Sequence[str | None] | None = None,
) -> pa.Table:
    """Build an Arrow table with the standard document columns plus ``CONFLICTING_COLUMNS``."""
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "source": pa.array(sources or [None] * len(texts), pa.string()),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
            **dict.fromkeys(
                CONFLICTING_COLUMNS, pa.array(["kept"] * len(texts), pa.string())
            ),
        }
    )


def documents(spark: SparkSession, *columns: Sequence | None) -> DataFrame:
    """Return the output of ``make_documents_table`` as a DataFrame with three partitions."""
    return spark.createDataFrame(make_documents_table(*columns)).repartition(3)


def write_data_dir(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``<folder>/<name>.parquet`` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_texts(folder: str) -> dict[int, str]:
    """Return document texts keyed by id, replacing null texts with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


def collect_by_key(df: DataFrame) -> dict:
    """Collect a DataFrame into a dict of tuples keyed by its first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of a string."""
    return hashlib.sha256(text.encode()).hexdigest()


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
