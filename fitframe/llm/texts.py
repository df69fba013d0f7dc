"""Text column helpers shared by all operators in this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, regexp_count

from fitframe.functions.columns import col


def clean_text(column: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(column: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(clean_text(column), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
