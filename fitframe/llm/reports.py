"""Reports that run each operator on a full table in a data directory, with counts and digests for comparing runs."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from fitframe.llm import recipes
from fitframe.llm.bm25 import TextIndex
from fitframe.llm.bpe import ByteLevelBPE, encode_and_decode
from fitframe.llm.chat import format_conversations, decode_example
from fitframe.llm.library_encoder import LibraryEncoder
from fitframe.llm.pii import find_pii
from fitframe.llm.secret_scan import find_secrets
from fitframe.llm.simhash import near_duplicate_groups
from fitframe.llm.token_shards import TokenShards, write_token_shards
from fitframe.llm.vector_search import VectorIndex
from fitframe.runtime.arrow import map_batches, slices
from fitframe.runtime.frames import spread
from fitframe.sources.store import Store
from fitframe.sources.tables import read_table

_CHAT_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_CHATS_PER_BATCH = 10_000


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = recipes.BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    round_trip = encode_and_decode("text", ByteLevelBPE.from_file(tokenizer))
    docs = _read_documents(spark, data_dir).select("doc_id", round_trip.alias("coded"))
    return docs.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts of emails, IP addresses, card numbers and phone numbers."""
    return _span_report(
        _read_documents(spark, data_dir),
        find_pii("text"),
        ["email", "ip", "card", "phone"],
    )


def chat_examples(
    spark: SparkSession, data_dir: str, tokenizer: str = recipes.BYTE_TOKENIZER
) -> DataFrame:
    """Tokenize each conversation, with a loss mask over the assistant messages."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), ByteLevelBPE.from_file(tokenizer)
    )


def chat_digests(
    turns: DataFrame, tokenizer: str = recipes.BYTE_TOKENIZER
) -> DataFrame:
    """Format conversations, decode their tokens, and hash the turns and the text selected by the loss mask."""
    bpe = ByteLevelBPE.from_file(tokenizer)
    decoded = decode_example("token_ids", "loss_mask", bpe).alias("read")
    parts = format_conversations(turns, bpe).select("conv_id", "part", decoded)
    parts = parts.select(
        "conv_id",
        "part",
        "read.turns",
        "read.loss_text",
        length("read.formatted").alias("length"),
    )
    # SHA-256 is sequential, so stream each conversation's parts through a single task in small batches.
    return map_batches(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_chats,
        _CHAT_DIGEST_SCHEMA,
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts of credential assignments, access keys and long hex strings."""
    return _span_report(
        _read_documents(spark, data_dir),
        find_secrets("text"),
        ["assign", "access", "hex"],
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to binary token shards, then fetch each by key and report its offset, length and CRC-32."""
    encoder = LibraryEncoder.from_file(
        recipes.WORD_TOKENIZER, recipes.END_ID, by_word=True
    )
    shard_dir = f"{Store.for_job(spark, 'token_shards', data_dir, output_dir).folder}/{uuid.uuid4().hex}"
    written = write_token_shards(
        read_table(spark, data_dir, "documents"), shard_dir, encoder, encoder.largest_id
    )
    shards = TokenShards.open(written.folder)
    return shards.fetch(shards.keys(spark), packed=True).select(
        col("key").alias("doc_id"),
        "start",
        expr("length(token_ids) div 4").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), recipes.NEAR_DEDUP_SETTINGS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def similar_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    query_every: int = 50,
) -> DataFrame:
    """Return the top ``k`` BM25 matches for the full text of each document whose id is divisible by ``query_every``."""
    docs = read_table(spark, data_dir, "documents")
    index = TextIndex.build(
        spread(docs), Store.for_job(spark, "text_index", data_dir, output_dir)
    )
    return index.search(docs.filter(col("doc_id") % query_every == 0), k)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` matches by inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings)
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return index.search(queries, k, index.calibrate(queries, k).ratio)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and report each document's size, source target and sampled word count."""
    decisions = recipes.plan_mix(_read_documents(spark, data_dir)).decisions()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = recipes.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = spread(docs).select(
        "doc_id",
        recipes.is_held_out().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= recipes.QUALITY_THRESHOLD).cast("int")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Count the spans of each of ``base_kinds``, hash those spans, and list all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def _digest_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for batch_slice in slices(batch)
        for row in batch_slice.to_pylist()
    )
    digests = (
        (conv_id, *_digest_chat(parts))
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    types = [
        pa.string() if field.endswith("string") else pa.int64()
        for field in _CHAT_DIGEST_SCHEMA.split(", ")
    ]
    for chunk in batched(digests, _CHATS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), types)), _CHAT_DIGEST_SCHEMA.split()[::2]
        )


def _digest_chat(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        n_turns += len(part["turns"])
        loss_chars += len(part["loss_text"])
        formatted_chars += part["length"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
