"""Tests for ranks, running totals, splits, folds and joins on small synthetic tables with edge cases."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_first, lit, row_number

from fitframe.functions.columns import shuffle_key
from fitframe.operators import joins, ordering, splits
from tests.support import fetch, shuffle_by_hash


@pytest.fixture(scope="module")
def rows(spark):
    """Return 9,001 rows with skewed labels: one third ``hot``, some null, and one singleton class."""
    label = "case when id = 5 then 'lone' when id % 3 = 0 then 'hot' when id % 10 != 1 then string(id % 4) end as label"
    return spark.range(9001, numPartitions=5).selectExpr(
        "id", label, "nullif(id % 7, 0) as amount"
    )


def test_running_totals_across_many_sections_match_window_sum(rows, monkeypatch):
    monkeypatch.setattr(ordering, "SECTION_BITS", 6)
    order_by = [desc_nulls_first("amount"), "id"]
    preceding_window = (
        Window.partitionBy("label")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = rows.withColumn(
        "before", coalesce(F.sum("amount").over(preceding_window), lit(0))
    )
    actual = ordering.with_running_totals(
        rows, {"before": "amount"}, order_by, ["label"]
    )
    assert fetch(actual, "id").equals(fetch(expected, "id"))


def test_shuffled_rank_matches_window_row_number(rows):
    expected = (
        row_number().over(Window.partitionBy("label").orderBy(shuffle_key("s", "id")))
        - 1
    )
    ranked_df = ordering.with_shuffled_rank(
        rows, "rank", "id", "s", ["label"]
    ).withColumn("expected", expected)
    assert ranked_df.where("rank = expected").count() == 9001


def test_random_split_selects_lowest_hashes_regardless_of_partitioning(rows):
    result = fetch(
        splits.random_split(
            rows.repartition(3), "id", {"test": 0.3, "val": 0.5}, seed=9
        )
    )
    assert (
        list(shuffle_by_hash(result, "id", 9).split)
        == ["test"] * 2701 + ["val"] * 3150 + ["train"] * 3150
    )


def test_stratified_split_preserves_class_proportions_and_tags_ineligible_rows(rows):
    result = fetch(
        splits.random_split(
            rows, "id", {"val": 0.25}, 1, "label", among=col("amount") > 1, others="x"
        )
    )
    eligible = result[result.amount > 1]
    assert set(result.split[~(result.amount > 1)]) == {"x"}
    assert (eligible.split == "val").sum() == math.ceil(len(eligible) / 4)
    for _, stratum in eligible.groupby("label", dropna=False):
        assert abs((stratum.split == "val").sum() - len(stratum) / 4) < 1


@pytest.mark.parametrize(("n_rows", "n_val"), [(0, 0), (1, 1), (10, 3), (11, 4)])
def test_split_sizes_of_tiny_tables(spark, n_rows, n_val):
    assert (
        splits.random_split(spark.range(n_rows), "id", {"val": 0.3}, 1)
        .where("split = 'val'")
        .count()
        == n_val
    )
    assert (
        splits.ordered_split(spark.range(n_rows), "id", 0.7)
        .where("split = 'test'")
        .count()
        == n_val
    )


@pytest.mark.parametrize("share", [0.001, 0.37, 1.0])
def test_ordered_split_converges_to_exact_cutoff(spark, monkeypatch, share):
    monkeypatch.setattr(splits, "_PIVOT_SAMPLE", 256)
    split_df = splits.ordered_split(
        spark.range(5000).selectExpr("string(id) as name"), "name", share
    )
    train = sorted(row.name for row in split_df.where("split = 'train'").collect())
    assert train == sorted(map(str, range(5000)))[: round(5000 * share)]


def test_random_split_rejects_duplicate_keys_at_cutoff(spark):
    with pytest.raises(ValueError, match="repeats"):
        splits.random_split(
            spark.range(4).select(lit(1).alias("id")), "id", {"val": 0.5}, 1
        )


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(3, [1, 1, 1]), (5003, [1251, 1251, 1251, 1250])]
)
def test_consecutive_folds_have_exact_sizes(spark, n_rows, sizes):
    folds = shuffle_by_hash(
        fetch(splits.with_consecutive_folds(spark.range(n_rows), "id", 4, "f")),
        "id",
        "f",
    ).fold
    assert (
        folds.is_monotonic_increasing
        and list(folds.value_counts().sort_index()) == sizes
    )


def test_all_rows_go_to_last_batch_when_fewer_rows_than_batches(spark):
    batches = splits.assign_epoch_batches(
        spark.range(7), "id", epochs=2, batch_size=128, batch_count=10
    )
    batches = fetch(batches, "epoch", "row_no")
    assert (len(batches), set(batches.batch_by_size), set(batches.batch_by_count)) == (
        14,
        {0},
        {9},
    )
    assert list(batches.id[0]) != list(batches.id[1])


@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=8), st.floats(0, 1))
def test_allocations_sum_to_total_and_are_proportional(sizes, fraction):
    total = int(fraction * sum(sizes))
    quotas = splits.allocate_proportionally(total, dict(enumerate(sizes)))
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[label] * sum(sizes) - total * size) <= sum(sizes)
        for label, size in enumerate(sizes)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_keys_when_table_is_too_large_to_broadcast(
    spark, rows, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 500)
    lookup_df = spark.createDataFrame(
        pd.DataFrame({"label": ["hot", "lone", "2", "unused"], "code": range(4)})
    )
    joined_df = joins.lookup_join(rows, lookup_df, ["label"], spread_by="id", how=how)
    assert fetch(joined_df, "id").equals(
        fetch(rows.join(lookup_df, "label", how), "id")
    )


def test_one_to_one_join_reports_unmatched_key(spark):
    left = spark.range(5).withColumn("a", -col("id"))
    right = spark.range(5).withColumn("b", 2 * col("id"))
    assert (
        joins.join_one_to_one("id", left, right.orderBy(desc("id")))
        .where("b = -2 * a")
        .count()
        == 5
    )
    with pytest.raises(PySparkException, match="no row for id 3"):
        joins.join_one_to_one("id", left, right.where("id != 3")).count()
