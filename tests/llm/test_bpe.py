"""Test byte-level BPE against the reference ``tokenizers`` library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from fitframe.llm import bpe, recipes, reports
from fitframe.llm.vocabulary import WordCache
from tests.llm.support import (
    collect_by_key,
    documents,
    load_reference_tokenizer,
    sha256,
    read_texts,
)

FUZZ_FRAGMENTS = [
    *"aaeltsdmrv'' \n\t1.é  \x1f語🙂",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|",
    "|>",
]


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(recipes.BYTE_TOKENIZER)


def test_report_matches_reference(spark, corpus, library):
    expected = {}
    for doc_id, text in read_texts(corpus).items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected[doc_id] = (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
    assert collect_by_key(reports.bpe_round_trip(spark, corpus)) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_and_round_trips(tokenizer, library, texts):
    encoded = bpe.TextEncoder(tokenizer)(pa.array(["skipped", *texts])[1:])
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == texts


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=8),
        min_size=1,
        max_size=4,
    )
)
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(
    tokenizer, library, id_sequences
):
    decoded = tokenizer.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, False) for ids in id_sequences]


def test_cache_eviction_preserves_special_tokens(tokenizer):
    cache = WordCache(tokenizer.encode_words, {b"<x>": 7}, max_bytes=200)
    for start in range(0, 120, 20):
        words = [f"word{i}".encode() for i in range(start, start + 40)]
        expected = tokenizer.encode_words(pa.array(words)).flatten().to_pylist()
        assert cache.encode(pa.array([[*words, b"<x>"]])).to_pylist() == [
            [*expected, 7]
        ]


def test_encode_and_decode_columns_handle_duplicates_nulls_and_invalid_utf8(
    spark, tokenizer
):
    docs_df = documents(spark, ["a b", "a b", None], [1, 1, None]).select("text")
    docs_df = docs_df.union(spark.range(1).select(lit(b"x\xff").cast("string")))
    decoded_df = docs_df.select(
        bpe.decode(bpe.encode("text", tokenizer), tokenizer),
        bpe.decode(lit(None), tokenizer),
    )
    assert sorted(map(tuple, decoded_df.collect())) == [
        ("", ""),
        ("a b", ""),
        ("a b", ""),
        ("x�", ""),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="a normalizer.*end_of_word_suffix"):
        bpe.ByteLevelBPE.from_file(recipes.WORD_TOKENIZER)


def test_empty_table(spark, empty):
    assert reports.bpe_round_trip(spark, empty).collect() == []
