"""Data profiling: completeness, summary statistics, value counts, histograms and outliers.

A value is *missing* if it is null, NaN or infinite. The operators aggregate by column position, so the same plan
handles any number of columns and tasks pre-aggregate before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    rint,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from fitframe.functions.columns import (
    assemble_features,
    col,
    double_array_literal,
    missing_flags,
)
from fitframe.operators.joins import lookup_join
from fitframe.operators.ordering import with_rank, with_running_totals
from fitframe.operators.reshape import (
    column_name_at,
    split_columns_by_type,
    melt_categories,
    melt_numbers,
    union_all,
)
from fitframe.runtime.arrow import map_batches, to_numpy

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Wide tables are scanned in chunks of this many columns: whole-stage codegen is limited to 100 fields, and sketches
# use hash aggregation only up to 128 groups.
_COLUMNS_PER_SCAN = 90
_BATCH_SUMMARY_SCHEMA = "position int, n long, missing long, mean double, squares double, low double, high double"


def count_rows_per_key(df: DataFrame, key: str, *extra_columns: str) -> DataFrame:
    """Return each key with its row count ``n_copies`` and ``extra_columns``, which must be constant per key."""
    return df.groupBy(col(key), *map(col, extra_columns)).agg(
        count("*").alias("n_copies")
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise ``ValueError`` with an example value if ``key`` contains duplicates or nulls."""
    violation = (
        count_rows_per_key(df, key)
        .filter((F.col("n_copies") > 1) | col(key).isNull())
        .first()
    )
    if violation:
        raise ValueError(
            f"{key} is not a key: {violation[key]!r} occurs {violation.n_copies} time(s)"
        )


def profile_nulls(
    df: DataFrame, names: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(column_name, by..., data_type, n_rows, n_present, n_missing)`` per column and group."""
    dtypes = dict(df.dtypes)

    def profile_chunk(chunk: Sequence[str]) -> DataFrame:
        melted = df.select(
            *map(col, by),
            posexplode(missing_flags(df, chunk)).alias("position", "missing"),
        )
        counts = melted.groupBy("position", *map(col, by)).agg(
            count("*").alias("n_rows"), count_if("missing").alias("n_missing")
        )
        return counts.select(
            column_name_at(chunk).alias("column_name"),
            *map(col, by),
            column_name_at([dtypes[name] for name in chunk]).alias("data_type"),
            "n_rows",
            (F.col("n_rows") - F.col("n_missing")).alias("n_present"),
            "n_missing",
        )

    return union_all(
        map(
            profile_chunk,
            batched(
                names or [name for name in dtypes if name not in by], _COLUMNS_PER_SCAN
            ),
        )
    )


def compute_feature_stats(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return counts, mean, sample standard deviation, minimum and maximum per numeric ``feature`` and group."""

    def summarize_chunk(chunk: Sequence[str]) -> DataFrame:
        stats = _aggregate_stats_by_position(melt_numbers(df, chunk, by), by)
        return stats.withColumn("position", column_name_at(chunk)).withColumnRenamed(
            "position", "feature"
        )

    return union_all(map(summarize_chunk, batched(names, _COLUMNS_PER_SCAN)))


def compute_global_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ungrouped ``compute_feature_stats`` results in a single scan, regardless of the column count.

    Wide tables are not melted. Each batch yields a count, mean and sum of squared deviations per column. These
    partial aggregates are merged around the global mean to avoid losing precision on values with a large offset.
    """
    if len(names) <= _COLUMNS_PER_SCAN:
        return compute_feature_stats(df, names)
    batch_stats = map_batches(
        df.select(assemble_features(names).alias("values")),
        _summarize_batches,
        _BATCH_SUMMARY_SCHEMA,
    )
    mean = try_divide(
        *(
            F.sum(term).over(Window.partitionBy("position"))
            for term in (expr("n * mean"), "n")
        )
    )
    return (
        batch_stats.withColumn("overall", mean)
        .groupBy("position")
        .agg(
            F.sum("n").alias("n_present"),
            F.sum("missing").alias("n_missing"),
            first("overall").alias("mean_value"),
            expr(
                "if(sum(n) > 1, sqrt(sum(squares + n * pow(mean - overall, 2)) / (sum(n) - 1)), null) as std_value"
            ),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
        .withColumn("position", column_name_at(names))
        .withColumnRenamed("position", "feature")
    )


def describe(df: DataFrame) -> DataFrame:
    """Profile every column exactly: role, completeness, distinct count and, if numeric, moments and quartiles.

    Quartiles are linearly interpolated from cumulative counts of the distinct values, so no task holds a whole
    column in memory as it would with ``percentile``.
    """
    numeric, categorical = split_columns_by_type(df)
    return _describe_numeric_columns(df, numeric).unionByName(
        _describe_categorical_columns(df, categorical), allowMissingColumns=True
    )


def approx_describe(
    df: DataFrame, names: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Estimate the quartiles (rank error ``1 / accuracy``) and distinct counts (about 2% error) of numeric columns."""

    def sketch_chunk(chunk: Sequence[str]) -> DataFrame:
        value_hash = when(F.col("value").isNotNull(), xxhash64("value"))
        sketches = (
            melt_numbers(df, chunk)
            .groupBy("position")
            .agg(
                count("value").alias("n_present"),
                F.min("value").alias("min_value"),
                percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                    "quartiles"
                ),
                F.max("value").alias("max_value"),
                hll_sketch_estimate(hll_sketch_agg(value_hash)).alias("n_distinct"),
            )
        )
        quartiles = [
            F.col("quartiles")[position].alias(name)
            for position, name in enumerate(QUARTILES)
        ]
        return sketches.select(
            column_name_at(chunk).alias("column_name"),
            "n_present",
            "min_value",
            *quartiles,
            "max_value",
            "n_distinct",
        )

    return union_all(map(sketch_chunk, batched(names, _COLUMNS_PER_SCAN)))


def count_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the value counts of each column as ``(column_name, category, n_rows)``, excluding nulls."""
    counts = (
        melt_categories(df, names)
        .filter("value is not null")
        .groupBy("position", "value")
        .count()
    )
    return counts.select(column_name_at(names), "value", "count").toDF(
        "column_name", "category", "n_rows"
    )


def rank_categories(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extend ``count_categories`` with each value's ``share`` and 1-based ``value_rank`` by descending frequency."""
    ranked = with_rank(
        count_categories(df, names),
        "rank",
        [desc("n_rows"), "category"],
        ["column_name"],
    )
    non_null_counts = df.agg(*[count(col(name)) for name in names]).first()
    total = create_map(
        *[lit(item) for pair in zip(names, non_null_counts) for item in pair]
    )[F.col("column_name")]
    return ranked.select(
        "column_name",
        "category",
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
        (F.col("rank") + 1).cast("int").alias("value_rank"),
    )


def compute_density_histogram(
    df: DataFrame, names: Sequence[str], bins: int = 20
) -> DataFrame:
    """Return an equal-width histogram normalized to unit area for each numeric column, including empty bins."""
    counts, low, high = _count_rows_per_bin(df, names, bins)
    per_column = counts.groupBy("position").agg(
        F.sum("n_rows").alias("n_present"),
        map_from_entries(collect_list(struct("bin", "n_rows"))).alias("bins"),
    )
    bin_width = (high - low) / bins
    n_rows = coalesce(try_element_at("bins", "bin"), lit(0))
    return per_column.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        column_name_at(names).alias("column_name"),
        "bin",
        (low + F.col("bin") * bin_width).alias("lower_edge"),
        (low + (F.col("bin") + 1) * bin_width).alias("upper_edge"),
        n_rows.alias("n_rows"),
        (n_rows / (F.col("n_present") * bin_width)).alias("density"),
    )


def compute_class_distribution(
    df: DataFrame, names: Sequence[str], label: str, classes: Sequence, bins: int = 20
) -> DataFrame:
    """Return the count and share of each of ``classes`` per numeric feature and non-empty equal-width bin."""
    counts, _, _ = _count_rows_per_bin(
        df.filter(col(label).isin(*classes)), names, bins, [label]
    )
    class_count = when(col(label) == F.col("_class"), F.col("n_rows")).otherwise(0)
    per_class = (
        counts.withColumn("_class", explode(lit(list(classes))))
        .groupBy("position", "bin", "_class")
        .agg(F.sum(class_count).alias("n_rows"))
    )
    share = F.col("n_rows") / F.sum("n_rows").over(
        Window.partitionBy("position", "bin")
    )
    return per_class.select(
        column_name_at(names).alias("feature"),
        "bin",
        F.col("_class").alias(label),
        "n_rows",
        share.alias("share"),
    )


def find_class_outliers(
    df: DataFrame, key: str, names: Sequence[str], label: str, z_threshold: float = 3.0
) -> DataFrame:
    """Return the measurements more than ``z_threshold`` sample standard deviations from their class mean."""
    melted = melt_numbers(df.filter(col(label).isNotNull()), names, [key, label])
    stats = _aggregate_stats_by_position(melted, [label]).filter(
        "min_value < max_value"
    )
    deviation = F.col("value") - F.col("mean_value")
    return (
        lookup_join(melted, stats, [label, "position"], spread_by=key)
        .filter(F.abs(deviation) > z_threshold * F.col("std_value"))
        .select(
            col(key),
            column_name_at(names).alias("feature"),
            col(label),
            F.col("value").alias("measurement"),
            (deviation / F.col("std_value")).alias("z_score"),
        )
    )


def _aggregate_stats_by_position(
    melted: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    return melted.groupBy(*map(col, by), "position").agg(
        count("value").alias("n_present"),
        count_if(isnull("value")).alias("n_missing"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = to_numpy(batch["values"])
        is_finite = np.isfinite(values)
        counts = is_finite.sum(axis=0)
        values = np.where(is_finite, values, np.nan)
        means = np.nansum(values, axis=0) / np.maximum(counts, 1)
        yield pa.record_batch(
            {
                "position": np.arange(len(counts), dtype=np.int32),
                "n": counts,
                "missing": len(values) - counts,
                "mean": means,
                "squares": np.nansum((values - means) ** 2, axis=0),
                "low": pa.array(
                    np.fmin.reduce(values, initial=np.inf), mask=counts == 0
                ),
                "high": pa.array(
                    np.fmax.reduce(values, initial=-np.inf), mask=counts == 0
                ),
            }
        )


def _describe_numeric_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    def interpolate_quantile(probability: float) -> Column:
        def value_at(rank: Column) -> Column:
            return F.max(when(F.col("n_below") <= rank, F.col("value")))

        rank = probability * (F.col("n_present") - 1)
        lower = value_at(floor(rank))
        upper = value_at(ceil(rank))
        return lower + (upper - lower) * (rank - floor(rank))

    melted = melt_numbers(df, names)
    stats = _aggregate_stats_by_position(melted)
    counts = melted.groupBy("position", "value").count()
    cumulative_counts = with_running_totals(
        counts, {"n_below": "count"}, [asc_nulls_last("value")], ["position"]
    )
    quartiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    # The stats have one row per column, so they are safe to broadcast.
    joined = cumulative_counts.join(broadcast(stats), "position")
    return (
        joined.groupBy(*stats.columns)
        .agg(count("value").alias("n_distinct"), *quartiles)
        .select(
            column_name_at(names).alias("column_name"),
            lit("numeric").alias("column_role"),
            *[
                "n_present",
                "n_missing",
                "n_distinct",
                "mean_value",
                "std_value",
                "min_value",
                *QUARTILES,
                "max_value",
            ],
        )
    )


def _describe_categorical_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, F.col("count")).otherwise(0))

    counts = melt_categories(df, names).groupBy("position", "value").count()
    return counts.groupBy(
        column_name_at(names).alias("column_name"),
        lit("categorical").alias("column_role"),
    ).agg(
        count_rows_where(isnotnull("value")).alias("n_present"),
        count_rows_where(isnull("value")).alias("n_missing"),
        count("value").alias("n_distinct"),
    )


def _count_rows_per_bin(
    df: DataFrame, names: Sequence[str], bins: int, by: Sequence[str] = ()
) -> tuple[DataFrame, Column, Column]:
    """Return ``(position, bin, by..., n_rows)`` for the non-empty bins, plus each position's histogram bounds."""
    melted = melt_numbers(df, names, by).filter("value is not null")
    ranges = [(0.0, 1.0)] * len(names)
    for position, low, high in (
        melted.groupBy("position").agg(F.min("value"), F.max("value")).collect()
    ):
        ranges[position] = (low, high) if low < high else (low - 0.5, high + 0.5)
    low, high = (
        double_array_literal(bounds)[F.col("position")] for bounds in zip(*ranges)
    )
    # Round to nine decimals so floating-point error does not put a value on a bin edge into the previous bin.
    quotient = rint(bins * (F.col("value") - low) / (high - low) * 1e9) / 1e9
    binned = melted.withColumn("bin", least(floor(quotient), lit(bins - 1)).cast("int"))
    return (
        binned.groupBy("position", "bin", *map(col, by)).agg(
            count("*").alias("n_rows")
        ),
        low,
        high,
    )
