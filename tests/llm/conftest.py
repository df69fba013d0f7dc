"""Shared data directory and tokenizer fixtures for the text tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitframe.llm.bpe import ByteLevelBPE
from fitframe.llm.recipes import BYTE_TOKENIZER
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_table, write_data_dir


@pytest.fixture(scope="session")
def corpus(small, tmp_path_factory) -> str:
    """Documents and labels from ``small``, plus the edge-case texts with negative ids and a null source."""
    base_docs = pq.read_table(f"{small}/documents.parquet").to_pydict()
    edge_case_docs = make_documents_table(
        EDGE_CASE_TEXTS, range(-50, -50 * len(EDGE_CASE_TEXTS) - 1, -50)
    )
    docs = pa.concat_tables(
        [
            make_documents_table(
                base_docs["text"], base_docs["doc_id"], base_docs["source"]
            ),
            edge_case_docs,
        ]
    )
    labels = pq.read_table(f"{small}/labels.parquet")
    return write_data_dir(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory) -> str:
    """Empty tables with the input schemas."""
    names = ("documents", "labels", "embeddings", "conversations")
    tables = {
        name: pq.read_schema(f"{tiny}/{name}.parquet").empty_table() for name in names
    }
    return write_data_dir(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def tokenizer() -> ByteLevelBPE:
    return ByteLevelBPE.from_file(BYTE_TOKENIZER)
