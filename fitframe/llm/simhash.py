"""Near-duplicate detection using 64-bit SimHash fingerprints.

Fingerprints are deduplicated, then split into tiles by popcount. Two tiles are compared by exact Hamming distance
(XOR and popcount) unless their popcounts differ by more than the radius. Each comparison emits only a spanning forest
of its edges, so a large cluster of near-duplicates is never materialized as all pairs.

The number of tile pairs is quadratic in the number of fingerprints. When it saves comparisons, fingerprints are first
bucketed by several band masks and tiled within each bucket. The masks guarantee that any two fingerprints within the
radius share a bucket, so bucketing does not change the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    collect_list,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fitframe.functions.columns import col
from fitframe.llm.components import (
    COMPONENT_SCHEMA,
    Edges,
    connected_components,
    contract_edges,
)
from fitframe.llm.texts import unique_column_name, clean_text
from fitframe.operators.joins import lookup_join
from fitframe.runtime.arrow import map_batches, sliced_udf
from fitframe.runtime.frames import checkpoint

BITS = 64
_SHINGLES_PER_CHUNK = (1 << 16) - 1
_PAIRS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. ``tile_size`` and ``group_size`` affect only performance, not the result.

    Attributes:
        shingle_words: number of words per shingle.
        radius: maximum Hamming distance between near-duplicate fingerprints.
        seed: XXH64 seed used to hash shingles.
        tile_size: approximate maximum number of fingerprints per tile.
        group_size: target number of fingerprints per bucket.
    """

    shingle_words: int = 4
    radius: int = 4
    seed: int = 42
    tile_size: int = 1 << 15
    group_size: int = 1 << 17


def fingerprint(text: Column | str, settings: SimHash = SimHash()) -> Column:
    """Return the SimHash fingerprint of the full text as a long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is 1 if it is set in more than half of the
    shingle hashes, counting duplicates. Text shorter than one shingle is treated as a single shingle. Null text or
    text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> pa.Int64Array:
        bits = [
            _majority_bits(text, settings)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return sliced_udf(lambda: fingerprint_batch, "long")(clean_text(text))


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the integer ``key``, ``fingerprint`` and ``component_id`` of every row; other columns are ignored.

    ``component_id`` is the smallest key in the row's connected component. Duplicate rows get the same result. Rows
    with a null key add no edges and have a null ``component_id``. Empty input returns no rows.
    """
    return group_fingerprints(
        docs.select(col(key), fingerprint(text, settings)), settings
    ).withColumnRenamed("id", key)


def group_fingerprints(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return ``id``, ``fingerprint`` and ``component_id`` for a two-column table of keys and their fingerprints."""
    fingerprints = checkpoint(
        fingerprints.toDF("id", "fingerprint").withColumn(
            "id", F.col("id").cast("long")
        )
    )
    nodes = fingerprints.filter("id is not null").groupBy("fingerprint")
    nodes = checkpoint(
        nodes.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    roots = connected_components(_find_edges(nodes, settings))
    duplicates = nodes.join(roots, "node", "left").filter(
        "copies > 1 or root is not null"
    )
    duplicates = duplicates.select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    component = when(F.col("id").isNotNull(), coalesce("root", "id")).alias(
        "component_id"
    )
    return lookup_join(fingerprints, duplicates, ["fingerprint"], "id", "left").select(
        "id", "fingerprint", component
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each ``near_duplicate_groups`` component, preserving all columns.

    If several rows share that key, only one is kept. All rows with a null key are kept.
    """
    groups = near_duplicate_groups(docs, settings, key, text).toDF(
        "id", "fingerprint", "root"
    )
    key_stats = groups.groupBy("id").agg(
        bool_or(expr("id = root")).alias("first"), F.count("*").alias("copies")
    )
    key_stats = checkpoint(key_stats.filter("not first or copies > 1"))
    temp_col = unique_column_name(docs, "listed")

    def flag_docs(keys: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            docs,
            keys.select(F.col("id").alias(key), lit(True).alias(temp_col)),
            [key],
            text,
            how,
        )

    columns = [col(name) for name in docs.columns]
    unique_docs = (
        flag_docs(key_stats, "left").filter(col(temp_col).isNull()).select(*columns)
    )
    duplicate_keys = key_stats.filter("first")
    if duplicate_keys.isEmpty():
        return unique_docs
    canonical_row = min_by(struct(*columns), clean_text(text)).alias(temp_col)
    return unique_docs.union(
        flag_docs(duplicate_keys, "inner")
        .groupBy(col(key))
        .agg(canonical_row)
        .select(f"{temp_col}.*")
    )


def build_band_masks(n_fingerprints: int, settings: SimHash) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one mask.

    With ``radius + m`` disjoint bands, at least ``m`` match exactly. A mask of 0 puts all fingerprints in one bucket.
    """
    key_bits = math.ceil(math.log2(max(n_fingerprints / settings.group_size, 1)))
    for n_matching in count(1):
        n_bands, width = settings.radius + n_matching, math.ceil(key_bits / n_matching)
        if n_bands > BITS or math.comb(n_bands, n_matching) >= 2**key_bits:
            return [0]
        if n_bands * width <= BITS:
            band_masks = [((1 << width) - 1) << band * width for band in range(n_bands)]
            return [sum(subset) for subset in combinations(band_masks, n_matching)]


def _majority_bits(text: bytes, settings: SimHash) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(settings.shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(settings.seed))
    bit_votes = np.zeros(BITS, np.int64)
    for chunk in batched(hashes, _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(np.array(chunk, np.uint64).view(np.uint8)).reshape(
            -1, BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(chunk)
    return bit_votes > 0


def _build_tiles(nodes: DataFrame, settings: SimHash) -> DataFrame:
    """Return ``(tile, members)``, where each tile is keyed by bucket, popcount and slice index."""
    masks = (
        np.array(build_band_masks(nodes.count(), settings), np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = [
        xxhash64(lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed = nodes.withColumn("ones", bit_count("fingerprint")).withColumn(
        "group", explode(array(*buckets))
    )
    slice_counts = bucketed.groupBy("group", "ones").agg(
        ceil(F.count("*") / settings.tile_size).alias("slices")
    )
    tile = struct(
        "group", "ones", pmod(xxhash64("fingerprint"), "slices").alias("slice")
    )
    members = collect_list(struct("node", "fingerprint")).alias("members")
    return checkpoint(
        lookup_join(bucketed, slice_counts, ["group", "ones"], "fingerprint")
        .groupBy(tile.alias("tile"))
        .agg(members)
    )


def _find_edges(nodes: DataFrame, settings: SimHash) -> DataFrame:
    """Return edges connecting fingerprints within the radius. Tile keys are paired before members are joined in."""
    tiles = _build_tiles(nodes, settings)
    candidate_popcount = explode(
        sequence("tile.ones", F.col("tile.ones") + settings.radius)
    ).alias("ones")
    tile_pairs = (
        tiles.select("tile", "tile.group", candidate_popcount)
        .join(
            tiles.select(F.col("tile").alias("partner"), "tile.group", "tile.ones"),
            ["group", "ones"],
        )
        .filter("tile <= partner")
        .join(tiles, "tile")
        .join(tiles.toDF("partner", "others"), "partner")
        .select("members", "others", expr("tile = partner").alias("same"))
    )
    return map_batches(
        tile_pairs, partial(_compare_tiles, settings.radius), COMPONENT_SCHEMA
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, is_same_tile in zip(*batch.columns):
            nodes, roots = contract_edges(
                _close_pairs(left.values, right.values, is_same_tile.as_py(), radius)
            )
            non_root = nodes != roots
            yield pa.record_batch({"node": nodes[non_root], "root": roots[non_root]})


def _close_pairs(
    left: pa.StructArray, right: pa.StructArray, is_same_tile: bool, radius: int
) -> Iterator[Edges]:
    """Yield node pairs within the radius in CPU-cache-sized chunks. Self-comparisons skip blocks below the diagonal."""
    left_nodes, left_hashes, right_nodes, right_hashes = (
        field.to_numpy() for field in (*left.flatten(), *right.flatten())
    )
    chunk_rows = max(_PAIRS_PER_CHUNK // len(right), 1)
    for row_start in range(0, len(left), chunk_rows):
        col_start = row_start if is_same_tile else 0
        distances = np.bitwise_count(
            left_hashes[row_start : row_start + chunk_rows, None].view("u8")
            ^ right_hashes[col_start:].view("u8")
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            yield left_nodes[row_start + rows], right_nodes[col_start + columns]
