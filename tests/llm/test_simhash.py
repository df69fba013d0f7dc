"""Tests for SimHash near-duplicate grouping and connected components, compared with brute-force references."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fitframe.llm import reports
from fitframe.llm.components import connected_components
from fitframe.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    group_fingerprints,
    build_band_masks,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents, read_texts


def reference_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_connected_components(fingerprints, edges)


def flipped(value: int, num_bits: int, rng: random.Random) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_report_matches_brute_force(spark, corpus):
    fingerprints = {
        key: reference_simhash(text) for key, text in read_texts(corpus).items()
    }
    groups = reference_duplicate_groups(fingerprints)
    expected = {
        key: (f"{fingerprint:016x}", groups[key])
        for key, fingerprint in fingerprints.items()
    }
    assert collect_by_key(reports.near_duplicates(spark, corpus)) == expected
    assert any(
        fingerprints[key] != fingerprints[canonical_key]
        for key, canonical_key in groups.items()
    )


@pytest.mark.parametrize(
    "settings", [SimHash(tile_size=30), SimHash(tile_size=30, group_size=100)]
)
def test_tiled_grouping_matches_brute_force_on_chains_and_skewed_cluster(
    spark, settings
):
    rng = random.Random(2)
    values = [0, 15, 31 << 40, 2**64 - 1, 2**63 - 1]
    values += [flipped(0xABCDEF12345, rng.randrange(4), rng) for _ in range(400)]
    for _ in range(800):
        values.append(flipped(values[-1], rng.choice([0, 3, 4, 4, 5, 32, 62]), rng))
    fingerprints = dict(zip(rng.sample(range(-5000, 5000), len(values)), values))
    rows = [
        (None, 0),
        *zip(fingerprints, np.array(values, np.uint64).view(np.int64).tolist()),
    ]
    groups_df = group_fingerprints(
        spark.createDataFrame(rows, "key long, bits long"), settings
    )
    assert dict(groups_df.drop("fingerprint").collect()) == reference_duplicate_groups(
        fingerprints
    ) | {None: None}


@pytest.mark.parametrize(
    "fingerprints, masks", [(10, 1), (10**7, 5), (3 * 10**10, 15), (10**12, 35)]
)
def test_fingerprints_within_hamming_radius_share_a_band(fingerprints, masks):
    band_masks = build_band_masks(fingerprints, SimHash())
    rng = random.Random(3)
    assert len(band_masks) == masks
    assert all(
        any(not mask & diff for mask in band_masks)
        for diff in [flipped(0, 4, rng) for _ in range(5000)]
    )


def test_components_are_merged_across_tasks(spark):
    rng = random.Random(4)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((2000, node) for node in range(1000, 1300)),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(300)
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "x long, y long"), links_per_task=120
    )
    assert dict(result_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        long_text,
        long_text.upper() + " more",
        None,
        " ",
        "twice",
        "twice",
        "twice",
        "own",
    ]
    keys = [8, 3, 2, 9, 4, 4, None, 6]
    docs = documents(spark, texts, keys)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_by_key(deduped_df.select("doc_id", "text", "listed")) == {
        keys[i]: (texts[i], "kept") for i in (1, 2, 4, 6, 7)
    }


def test_empty_table(spark, empty):
    assert reports.near_duplicates(spark, empty).collect() == []
