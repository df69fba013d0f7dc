"""Build a tokenized training mix from raw documents: ``python corpus_pipeline.py <data_dir> <output_dir>``.

The data directory contains the ``documents`` and ``labels`` tables. Each stage reads the previous stage's full output
and writes its own as Parquet, so no stage is recomputed and losing an executor only reruns that executor's tasks.

Every stage treats null text as empty, passes extra columns through, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, size, when

from fitframe.llm import recipes
from fitframe.llm.bpe import ByteLevelBPE, encode_and_decode
from fitframe.llm.pii import find_pii, redact
from fitframe.llm.simhash import drop_near_duplicates
from fitframe.llm.texts import unique_column_name, clean_text
from fitframe.runtime.session import build_session
from fitframe.sources.store import Store
from fitframe.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out the rows it rejects.

    If there are no labelled documents, all rows are kept.
    """
    return recipes.fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep(
        docs, recipes.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ``doc_id`` per group. Rows with a null id are kept."""
    return drop_near_duplicates(docs, recipes.NEAR_DEDUP_SETTINGS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` where the text changed. No rows are dropped."""
    temp_col = unique_column_name(docs, "redacted")
    redacted = col(temp_col)
    n_chars = when(redacted != col("text"), length(redacted)).otherwise(col("n_chars"))
    docs = docs.withColumn(temp_col, redact("text", find_pii("text")))
    return docs.withColumns({"text": redacted, "n_chars": n_chars}).drop(temp_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix. Each row appears zero, one or two times."""
    return recipes.plan_mix(docs).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decodes_back``, overwriting any existing columns with those names."""
    temp_col = unique_column_name(docs, "coded")
    ids = col(temp_col)["ids"]
    decoded = col(temp_col)["decoded"]
    new_cols = {
        "token_ids": ids,
        "n_tokens": size(ids).cast("long"),
        "decodes_back": decoded == clean_text("text"),
    }
    round_trip = encode_and_decode(
        "text", ByteLevelBPE.from_file(recipes.BYTE_TOKENIZER)
    )
    return docs.withColumn(temp_col, round_trip).withColumns(new_cols).drop(temp_col)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Output goes under ``spark.checkpoint.dir`` unless ``output_dir`` is set."""
    store = Store.for_job(spark, "corpus", sf_dir, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args()
    result_df = run_pipeline(build_session(args.master), args.data_dir, args.output_dir)
    result_df.agg(count("*").alias("rows"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
