"""Tests for source mixing, compared with a reference that sorts documents by their sampling key."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, when

from fitframe.llm import mixing, reports
from fitframe.llm.mixing import CorpusStats, MixSettings, allocate_budget
from tests.llm.support import documents, read_texts


def test_report_allocates_budget_and_approximates_source_targets(spark, corpus):
    rows = reports.source_mix(spark, corpus).collect()
    by_source = defaultdict(list)
    assert {row.doc_id: row.size for row in rows} == {
        k: len(t.encode().split()) for k, t in read_texts(corpus).items()
    }
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in by_source[name])
        for name in [*sorted(set(by_source) - {None}), None]
    }
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sizes)}, set()
    for _ in sizes:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[name] for name in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[name] for name in sizes.keys() - capped
        )
        capped |= {
            name
            for name in sizes
            if budget_per_weight * weights[name] > 2 * sizes[name]
        }
    for name, source_rows in by_source.items():
        target = min(budget_per_weight * weights[name], 2 * sizes[name])
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
    assert capped


def test_refined_thresholds_match_full_sort_and_produce_nested_mixes(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 5)
    source = when(col("id") % 3 == 0, "hot").when(
        col("id") % 7 > 0, (col("id") % 7).cast("string")
    )
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), source.alias("source"), expr("id % 41 as text")
    )
    stats = CorpusStats.take(docs, MixSettings(size=col))
    sampling_keys = dict(stats.rows.select("id", "draw").collect())
    previous_copies = Counter()
    for mix in stats.nested_mixes(
        dict.fromkeys(stats.sizes, 1), [9_001, 70_003], max_repeats=3
    ):
        rows = sorted(
            mix.decisions().collect(), key=lambda row: sampling_keys[row.doc_id]
        )
        for name in stats.sizes:
            source_rows = [row for row in rows if row.source == name]
            running_totals = accumulate(
                (row.size for row in source_rows * 3), initial=0
            )
            closest_total = min(
                running_totals, key=lambda total: abs(total - source_rows[0].target)
            )
            assert sum(row.size * row.copies for row in source_rows) == closest_total
        copies = Counter({row.doc_id: row.copies for row in rows})
        assert (
            previous_copies
            <= copies
            == Counter(row.doc_id for row in mix.apply(docs.repartition(5)).collect())
        )
        previous_copies = copies


def test_excess_budget_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 100, "c": 100, "d": 0, "e": 50}
    weights = {"a": 3, "b": 1, "c": 2, "d": 5}
    assert allocate_budget(sizes, weights, 140, 2) == {
        "a": 20,
        "b": 40,
        "c": 80,
        "d": 0,
        "e": 0,
    }
    assert allocate_budget(sizes, weights, 1000, 2) == {
        "a": 20,
        "b": 200,
        "c": 200,
        "d": 0,
        "e": 0,
    }


def test_mix_preserves_columns_with_nulls_and_duplicates(spark):
    docs = documents(
        spark,
        ["a b", "a b", None, "c", ""],
        [1, 1, 2, None, 3],
        ["x", "x", "x", None, "wordless"],
    )
    mixed_df = (
        CorpusStats.take(docs)
        .mix({"x": 1, None: 1, "wordless": 1}, 100, max_repeats=2)
        .apply(docs)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(
        row.doc_id for row in mixed_df.filter("quota = 'kept'").collect()
    ) == {1: 4, 2: 2, None: 2}


def test_empty_table(spark, empty):
    assert reports.source_mix(spark, empty).collect() == []
