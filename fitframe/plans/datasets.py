"""Column definitions for the input tables, and dataset loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fitframe.functions.columns import all_finite
from fitframe.operators.reshape import is_complete
from fitframe.sources.csv import read_train_and_test
from fitframe.sources.tables import has_table, read_table

SEED = 42
FOLD_SEED = "fold"

LOAN_COLUMN_TYPES = {
    "id": "bigint",
    "age": "int",
    "income": "bigint",
    "home": "string",
    "years_employed": "double",
    "intent": "string",
    "grade": "string",
    "amount": "int",
    "interest_rate": "double",
    "income_share": "double",
    "prior_default": "string",
    "history_years": "int",
    "loan_status": "int",
}
LOAN_NUMERIC_COLUMNS = [
    "age",
    "income",
    "years_employed",
    "amount",
    "interest_rate",
    "income_share",
    "history_years",
]
LOAN_CATEGORICAL_COLUMNS = ["home", "intent", "grade", "prior_default"]
FLOWER_MEASUREMENT_COLUMNS = [
    "sepal_length",
    "sepal_width",
    "petal_length",
    "petal_width",
]
MACHINE_FEATURES = [
    "footfall",
    "temp_mode",
    "aq",
    "uss",
    "cs",
    "voc",
    "rp",
    "ip",
    "temperature",
]
EMPLOYEE_NUMERIC_COLUMNS = [
    "last_evaluation",
    "projects",
    "monthly_hours",
    "tenure_years",
    "had_accident",
    "promoted",
]
CARD_NUMERIC_COLUMNS = [
    "balance",
    "balance_frequency",
    "purchases",
    "oneoff_purchases",
    "installment_purchases",
    "cash_advance",
    "purchase_frequency",
    "purchase_count",
    "credit_limit",
    "payments",
    "minimum_payments",
    "tenure_months",
]


def has_binary_label(label_col: str) -> Column:
    """Return true where the label is 0 or 1, and false otherwise, including for nulls."""
    return coalesce(col(label_col).isin(0, 1), lit(False))


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all loan applications from the table, falling back to ``train.csv`` and ``test.csv``."""
    if has_table(spark, data_dir, "loan_applications"):
        return read_table(spark, data_dir, "loan_applications")
    return read_train_and_test(spark, data_dir, LOAN_COLUMN_TYPES, "loan_status")


def load_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the applications whose ``loan_status`` is 0 or 1."""
    return loans(spark, data_dir).filter(col("loan_status").isin(0, 1))


def load_labelled_readings(
    spark: SparkSession, data_dir: str, feature_cols: list[str]
) -> DataFrame:
    """Load deduplicated machine readings with a valid ``failed`` label, selecting the given feature columns."""
    readings = read_table(spark, data_dir, "machine_readings").filter(
        col("failed").isin(0, 1)
    )
    return readings.select("reading_id", *feature_cols, "failed").distinct()


def load_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled readings whose features are all finite."""
    return load_labelled_readings(spark, data_dir, MACHINE_FEATURES).filter(
        all_finite(MACHINE_FEATURES)
    )


def load_complete_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated employee records with no missing values."""
    employees = read_table(spark, data_dir, "employee_surveys")
    return employees.filter(is_complete(employees)).distinct()


def load_complete_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card accounts whose numeric columns are all finite."""
    return read_table(spark, data_dir, "card_accounts").filter(
        all_finite(CARD_NUMERIC_COLUMNS)
    )
