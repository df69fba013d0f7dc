"""Test each stage of the corpus pipeline on a corpus seeded with synthetic test cases."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from fitframe.llm import recipes
from fitframe.sources.store import Store
from tests.llm.support import (
    make_documents_table,
    write_data_dir,
    load_reference_tokenizer,
    read_texts,
)


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    texts = read_texts(corpus)
    labels = pq.read_table(f"{corpus}/labels.parquet")
    high_quality_texts = [
        texts[row["doc_id"]] for row in labels.to_pylist() if row["quality"] == 1
    ]
    base_text = " ".join(high_quality_texts[:8])
    pii_text = (
        " ".join(high_quality_texts[8:16]) + " ann@example.org 4111 1111 1111 1111"
    )
    low_quality_text = " ".join(f"{word}###" for word in base_text.split())
    synthetic_docs = make_documents_table(
        [
            base_text,
            base_text,
            base_text,
            base_text + " the",
            pii_text,
            low_quality_text,
            " ".join(high_quality_texts[16:24]),
        ],
        [5000, 5000, 5001, 5002, 5003, 5004, None],
    )
    docs = pa.concat_tables(
        [pq.read_table(f"{corpus}/documents.parquet"), synthetic_docs]
    )
    result_df = corpus_pipeline.run_pipeline(
        spark,
        write_data_dir(tmp_path, documents=docs, labels=labels),
        str(tmp_path / "out"),
    )
    stage_outputs = [
        Store(spark, f"{tmp_path}/out/corpus").read(name).toArrow()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(table.schema == docs.schema for table in stage_outputs[:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(table["doc_id"].to_pylist()) for table in stage_outputs
    )

    assert [filtered[doc_id] for doc_id in (5000, 5001, 5002, 5003, 5004, None)] == [
        2,
        1,
        1,
        1,
        0,
        1,
    ]
    assert all(
        row["doc_id"] in filtered for row in labels.to_pylist() if row["quality"] == 1
    )
    assert [deduplicated[doc_id] for doc_id in (5000, 5001, 5002, 5003, None)] == [
        1,
        0,
        0,
        1,
        1,
    ]
    assert deduplicated < filtered and redacted == deduplicated
    (redacted_row,) = (
        row for row in stage_outputs[2].to_pylist() if row["doc_id"] == 5003
    )
    assert redacted_row["text"].endswith(" <EMAIL> <CARD>") and redacted_row[
        "n_chars"
    ] == len(redacted_row["text"])
    assert (
        mixed.keys() < redacted.keys()
        and set(mixed.values()) == {1, 2}
        and encoded == mixed
    )

    reference_tokenizer = load_reference_tokenizer(recipes.BYTE_TOKENIZER)
    for row in result_df.filter("doc_id < 50 or doc_id >= 5000").collect():
        assert (
            row.token_ids
            == reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.decodes_back, row.coded, row.redacted) == (
            len(row.token_ids),
            True,
            "kept",
            "kept",
        )


def test_empty_table(spark, empty):
    assert corpus_pipeline.run_pipeline(spark, empty).collect() == []
