"""Tests for binary token shards and their perfect hash index, using ``tokenizers`` as the reference encoder."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitframe.llm import recipes, reports
from fitframe.llm.library_encoder import LibraryEncoder
from fitframe.llm.perfect_hash import PerfectHash
from fitframe.llm.token_shards import TokenShards, write_token_shards
from tests.llm.support import (
    collect_by_key,
    documents,
    load_reference_tokenizer,
    read_texts,
)


@pytest.fixture(scope="module")
def encoders():
    return [
        LibraryEncoder.from_file(recipes.WORD_TOKENIZER, 2, by_word)
        for by_word in (True, False)
    ]


def test_report_matches_reference_tokenizer(spark, corpus):
    tokenizer = load_reference_tokenizer(recipes.WORD_TOKENIZER)
    expected = {}
    offset = 0
    for key, text in sorted(read_texts(corpus).items()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected[key] = offset, len(ids), zlib.crc32(ids)
        offset += len(ids)
    assert collect_by_key(reports.token_shards(spark, corpus)) == expected


def test_shards_store_raw_ids_in_key_order_and_support_lookup(spark, tmp_path):
    keys = [5, -(2**63), 2**63 - 1, 9, 9, None, *range(100, 160)]
    texts = [None, *(f"text of {key}" for key in keys[1:])]
    encoder = LibraryEncoder.from_file(recipes.BYTE_TOKENIZER, end_id=70_000)
    output_dir = tmp_path / "two words"
    write_token_shards(
        documents(spark, texts, keys), str(output_dir), encoder, encoder.largest_id
    )
    ids_by_key = dict(zip(keys, encoder(pa.array(texts).fill_null("")).to_pylist()))

    (output_dir / "shard-0000000-999999.bin").write_bytes(b"left by a lost executor")
    shard_files = (
        pq.read_table(output_dir / "shards").sort_by("shard")["file"].to_pylist()
    )
    payload = np.concatenate(
        [np.fromfile(output_dir / name, "<u4") for name in shard_files]
    ).tolist()
    assert payload == [
        token
        for key in sorted(keys, key=lambda key: (key is None, key))
        for token in ids_by_key[key]
    ]

    shards = TokenShards.open(str(output_dir))
    assert all(
        shards.get(key).tolist() == ids_by_key[key] for key in keys if key is not None
    )
    assert all(shards.get(key) is None for key in range(200, 700))
    fetched = shards.fetch(
        spark.createDataFrame([(9,), (101,), (101,), (103,), (8,), (None,)], "key long")
    ).collect()
    assert sorted(row.key for row in fetched) == [9, 101, 101, 103]
    assert all(
        ids == ids_by_key[key] == payload[offset : offset + len(ids)]
        for key, offset, ids in fetched
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("aB \t\n\x0b\x1ć'sΣ1.~^`"), min_size=1, max_size=5)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert (
        encoders[0](pa.array(texts)).to_pylist()
        == encoders[1](pa.array(texts)).to_pylist()
    )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_collision_free(count):
    keys = np.arange(count) * 7919 - 1000
    perfect_hash = PerfectHash.read(io.BytesIO(PerfectHash.build(keys).to_bytes()))
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(count))
    assert 64 * len(perfect_hash.words) <= 3.5 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 2, 1]))


def test_empty_table(spark, empty):
    assert reports.token_shards(spark, empty).collect() == []
