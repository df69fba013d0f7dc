"""Data profiling jobs: missing values, value distributions and per-class statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, asc_nulls_last, col, count, count_if, size

from fitframe.catalog import job
from fitframe.functions.columns import finite
from fitframe.operators import profile
from fitframe.operators.features import Scaler
from fitframe.operators.metrics import binary_auc
from fitframe.operators.ordering import with_rank
from fitframe.operators.reshape import (
    column_name_at,
    split_columns_by_type,
    is_complete,
    melt_numbers,
    missing_column_names,
)
from fitframe.plans.datasets import (
    CARD_NUMERIC_COLUMNS,
    FLOWER_MEASUREMENT_COLUMNS,
    LOAN_NUMERIC_COLUMNS,
    load_labelled_loans,
    loans,
)
from fitframe.sources.store import Store
from fitframe.sources.tables import read_table

PREVIEW_ROWS = 5


@job
def loan_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the labelled loan applications: role, completeness, distinct values and statistics.

    Validates that ``id`` is unique, and stores the profile and a preview of the rows with the lowest ids.
    """
    store = Store.for_job(spark, "loan_profile", data_dir, output_dir)
    profile.require_unique(loans(spark, data_dir), "id")
    applications = load_labelled_loans(spark, data_dir)
    store.write("preview", applications.orderBy("id").limit(PREVIEW_ROWS))
    return store.write("profile", profile.describe(applications.drop("id")))


@job
def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, proportion and rank of each value in every categorical loan column, most frequent first."""
    applications = loans(spark, data_dir)
    _, categorical_columns = split_columns_by_type(applications)
    return profile.rank_categories(applications, categorical_columns)


@job
def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a density histogram with 20 equal-width bins for every numeric loan feature."""
    return profile.compute_density_histogram(
        loans(spark, data_dir), LOAN_NUMERIC_COLUMNS
    )


@job
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate ROC AUC of each numeric loan feature to show how well it separates the classes.

    A feature that has no values in one or both classes is still included, with a null ``auc``.
    """
    long_df = melt_numbers(
        load_labelled_loans(spark, data_dir), LOAN_NUMERIC_COLUMNS, ["loan_status"]
    ).filter("value is not null")
    feature_indices = spark.range(len(LOAN_NUMERIC_COLUMNS), numPartitions=1).select(
        col("id").cast("int").alias("position")
    )
    scores = feature_indices.join(
        binary_auc(long_df, col("loan_status") == 1, "value", ["position"]),
        "position",
        "left",
    )
    scores = scores.fillna(0, ["n_positive", "n_negative"])
    return scores.select(
        column_name_at(LOAN_NUMERIC_COLUMNS).alias("score_name"),
        "n_positive",
        "n_negative",
        "auc",
    )


@job
def class_share_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate across 20 equal-width bins of each numeric passenger feature."""
    feature_columns = ["pclass", "age", "sibsp", "parch", "fare"]
    return profile.compute_class_distribution(
        read_table(spark, data_dir, "passengers"), feature_columns, "survived", [0, 1]
    )


@job
def table_info(
    spark: SparkSession, data_dir: str, table: str = "passengers"
) -> DataFrame:
    """Return the data type and the non-missing and missing value counts for every column of ``table``."""
    return profile.profile_nulls(read_table(spark, data_dir, table))


@job
def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the card accounts with the column mean."""
    cards = read_table(spark, data_dir, "card_accounts")
    scaler = Scaler.fit(cards, CARD_NUMERIC_COLUMNS)
    return cards.withColumns(
        {name: scaler.filled(name) for name in CARD_NUMERIC_COLUMNS}
    )


@job
def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each flower measurement, grouped by species."""
    flowers = read_table(spark, data_dir, "flowers").filter("species is not null")
    return profile.compute_feature_stats(
        flowers, FLOWER_MEASUREMENT_COLUMNS, ["species"]
    ).drop("n_missing")


@job
def sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flower measurements more than three standard deviations from their species mean."""
    return profile.find_class_outliers(
        read_table(spark, data_dir, "flowers"),
        "row_id",
        FLOWER_MEASUREMENT_COLUMNS,
        "species",
    )


@job
def null_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the employee records with missing values, along with the names of the affected columns.

    Splits the input into complete and incomplete rows and stores them as two tables.
    """
    store = Store.for_job(spark, "null_rows", data_dir, output_dir)
    employees = read_table(spark, data_dir, "employee_surveys")
    is_complete_row = is_complete(employees)
    store.write_all(
        complete=employees.filter(is_complete_row),
        incomplete=employees.filter(~is_complete_row),
    )
    incomplete_df = store.read("incomplete").withColumn(
        "missing", missing_column_names(employees)
    )
    return incomplete_df.select(
        "emp_id",
        "dept",
        "salary",
        size("missing").alias("n_missing"),
        array_join("missing", ",").alias("missing_columns"),
    )


@job
def row_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows per ``reading_id`` and assign row numbers to the deduplicated readings by timestamp, nulls last.

    Stores the number of duplicate keys.
    """
    store = Store.for_job(spark, "row_key", data_dir, output_dir)
    key_counts = profile.count_rows_per_key(
        read_table(spark, data_dir, "machine_readings"), "reading_id", "read_at"
    )
    ranked_df = with_rank(
        key_counts, "row_no", [asc_nulls_last("read_at"), "reading_id"]
    )
    duplicate_key_count = count_if(col("n_copies") > 1).alias("n_repeated_keys")
    store.write(
        "key_report", key_counts.agg(count("*").alias("n_keys"), duplicate_key_count)
    )
    return ranked_df.select("reading_id", "n_copies", "row_no")


@job
def wide_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-missing and missing values in every glucose column, separately for labelled and unlabelled windows."""
    windows = read_table(spark, data_dir, "glucose_windows")
    return profile.profile_nulls(
        windows.withColumn("labelled", finite("bg_plus_1_00").isNotNull()),
        by=["labelled"],
    )


@job
def wide_approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and distinct counts for every numeric glucose column, reading each value once."""
    windows = read_table(spark, data_dir, "glucose_windows")
    numeric_columns, _ = split_columns_by_type(windows)
    return profile.approx_describe(windows, numeric_columns)
