"""Exact evaluation metrics. Each takes grouping columns, so one job scores every model, fold and split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    avg,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    grouping_id,
    inline,
    lag,
    lead,
    lit,
    log,
    map_from_entries,
    posexplode_outer,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from fitframe.functions.columns import col
from fitframe.operators.ordering import with_running_totals

MIN_PROBABILITY = 1e-15
_CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def regression_scores(
    df: DataFrame, label: str, prediction: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``mse``, ``rmse``, ``mae`` and ``r2`` per group, skipping null labels and predictions.

    ``r2`` uses the group's own mean as the baseline, and is null if the group's labels are constant.
    """
    actual = col(label)
    error = col(prediction) - col(label)
    mse = avg(error * error)
    return (
        df.filter(error.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            when(
                F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))
            ).alias("r2"),
        )
    )


def log_loss(true_class_prob: Column) -> Column:
    """Return the per-row cross-entropy in nats; the probability is clipped to keep the loss finite."""
    return -log(
        when(true_class_prob < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(
            true_class_prob
        )
    )


def misclassified(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return the rows whose prediction differs from the label."""
    return df.filter(~col(label).eqNullSafe(col(prediction)))


def confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's confusion matrix as ``n_rows`` per (label, prediction) pair, including zero counts.

    A group's classes are the union of its labels and predictions.
    """
    class_pair = struct("truth", "prediction")
    grouped_df = (
        _contingency_counts(df, label, prediction, by)
        .groupBy(*by)
        .agg(
            array_union(collect_set("truth"), collect_set("prediction")).alias(
                "classes"
            ),
            map_from_entries(collect_list(struct(class_pair, "n"))).alias("counts"),
        )
    )
    pairs_df = grouped_df.withColumn("truth", explode("classes")).withColumn(
        "prediction", explode("classes")
    )
    n_rows = coalesce(try_element_at("counts", class_pair), lit(0))
    return pairs_df.select(*by, "truth", "prediction", n_rows).toDF(
        *by, label, prediction, "n_rows"
    )


def class_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return support, precision, recall and F1 per ``class_name``, plus ``macro`` and ``weighted`` averages."""

    def build_entry(name: Column, is_mean: bool, weight: Column) -> Column:
        return struct(
            name.alias("class_name"),
            lit(is_mean).alias("is_mean"),
            weight.cast("long").alias("weight"),
        )

    entries = array(
        build_entry(F.col("class").cast("string"), False, lit(1)),
        build_entry(lit("macro"), True, lit(1)),
        build_entry(lit("weighted"), True, F.col("support")),
    )
    means = [
        (F.sum(F.col(score) * F.col("weight")) / F.sum("weight")).alias(score)
        for score in _CLASS_SCORES
    ]
    exploded_df = _per_class_metrics(
        _contingency_counts(df, label, prediction, by), by
    ).select("*", inline(entries))
    report_df = exploded_df.groupBy(*by, "class_name", "is_mean").agg(
        F.sum("support").alias("support"), *means
    )
    return report_df.drop("is_mean")


def classification_scores(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    loss: Column | None = None,
) -> DataFrame:
    """Return ``n_rows``, ``accuracy``, ``macro_f1`` and ``micro_f1`` per group.

    If a per-row ``loss`` is given, its mean is computed in the same scan and returned as ``log_loss``.
    """
    accuracy = F.sum("hits") / F.sum("support")
    scores_df = (
        _per_class_metrics(_contingency_counts(df, label, prediction, by, loss), by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n_rows"),
            accuracy.alias("accuracy"),
            avg("f1_score").alias("macro_f1"),
            accuracy.alias("micro_f1"),
            (F.sum("loss") / F.sum("support")).alias("log_loss"),
        )
    )
    return scores_df.drop("log_loss") if loss is None else scores_df


def binary_auc(
    df: DataFrame, is_positive: Column, score: Column | str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_positive``, ``n_negative`` and the exact ROC ``auc`` per group; ``auc`` is null if a class is absent.

    Ties get half credit. Rows are pre-aggregated by distinct score, so any number of ties adds no extra cost.
    """
    counts_df = df.groupBy(*by, col(score).alias("_score")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    ranked_df = with_running_totals(
        counts_df, {"negatives_below": "negatives"}, ["_score"], by
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_below") + F.col("negatives") / 2)
    )
    return ranked_df.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("auc"),
    )


def one_vs_rest_auc(
    df: DataFrame, label: str, probabilities: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``binary_auc`` for each ``class`` in a group's labels, and the unweighted mean as ``macro_auc``.

    The ``label`` column holds a 0-based index into the ``probabilities`` array.
    """
    scores = df.select(
        *by,
        col(label).alias("truth"),
        posexplode_outer(probabilities).alias("class", "probability"),
    )
    auc_df = binary_auc(
        scores, F.col("truth") == F.col("class"), "probability", [*by, "class"]
    )
    return auc_df.filter("n_positive > 0").withColumn(
        "macro_auc", avg("auc").over(Window.partitionBy(*by))
    )


def adjusted_rand_index(
    df: DataFrame, label_a: str, label_b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and ``adjusted_rand``, the chance-corrected agreement of two clusterings, per group.

    Pair counts are derived from the contingency table and its marginals, without materializing the pairs.
    """
    contingency_df = _contingency_counts(df, label_a, label_b, by)
    grouping_sets = [[*by, "truth", "prediction"], [*by, "truth"], [*by, "prediction"]]
    sizes_df = contingency_df.groupingSets(
        grouping_sets, *by, "truth", "prediction"
    ).agg(F.sum("n").alias("size"), grouping_id().alias("margin"))
    size = F.col("size").cast("double")
    pairs_both, pairs_a, pairs_b = (
        F.sum(when(F.col("margin") == m, size * (size - 1) / 2)) for m in range(3)
    )
    n_rows = F.sum(when(F.col("margin") == 0, F.col("size")))
    expected_pairs = pairs_a * try_divide(
        pairs_b, n_rows.cast("double") * (n_rows - 1) / 2
    )
    ari = coalesce(
        try_divide(
            pairs_both - expected_pairs, (pairs_a + pairs_b) / 2 - expected_pairs
        ),
        lit(1.0),
    )
    return sizes_df.groupBy(*by).agg(n_rows.alias("n_rows"), ari.alias("adjusted_rand"))


def summarize_folds(
    scores_df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``mean_score`` and ``std_score`` (population standard deviation) across folds per group and ``metric``."""
    long = scores_df.unpivot(list(by), list(metrics), "metric", "score")
    return long.groupBy(*by, "metric").agg(
        avg("score").alias("mean_score"), stddev_pop("score").alias("std_score")
    )


def with_gradient(
    curve_df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``gradient`` to a short curve (e.g. a parameter sweep) using central differences, one-sided at the ends."""
    window = Window.partitionBy(*by).orderBy(x)
    prev_y = lag(y).over(window)
    current_y = F.col(y)
    next_y = lead(y).over(window)
    return curve_df.withColumn(
        "gradient",
        coalesce((next_y - prev_y) / 2, next_y - current_y, current_y - prev_y),
    )


def _contingency_counts(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str],
    loss: Column | None = None,
) -> DataFrame:
    """Aggregate rows into the non-empty cells of each group's contingency table."""
    return df.groupBy(
        *by, col(label).alias("truth"), col(prediction).alias("prediction")
    ).agg(
        count("*").alias("n"), F.sum(lit(0.0) if loss is None else loss).alias("loss")
    )


def _per_class_metrics(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, F.col(column)).otherwise(0))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    is_actual = F.col("truth") == F.col("class")
    is_predicted = F.col("prediction") == F.col("class")
    tp = sum_if("n", is_actual & is_predicted)
    support = sum_if("n", is_actual)
    n_predicted = sum_if("n", is_predicted)
    exploded_df = counts_df.withColumn(
        "class", explode(array_distinct(array_compact(array("truth", "prediction"))))
    )
    return exploded_df.groupBy(*by, "class").agg(
        tp.alias("hits"),
        support.alias("support"),
        sum_if("loss", is_actual).alias("loss"),
        safe_divide(tp, n_predicted).alias("precision_score"),
        safe_divide(tp, support).alias("recall_score"),
        safe_divide(2 * tp, support + n_predicted).alias("f1_score"),
    )
