"""Shallow decision trees with exact thresholds, for interpretable and auditable rules.

Features are not binned: each level aggregates rows by (node, feature, distinct value), computes cumulative sums
ordered by value, and selects the best split per node. The root is node 1, and node n has children 2n
(``x <= threshold``) and 2n + 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    expr,
    format_string,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from fitframe.functions.arrays import sigmoid
from fitframe.functions.columns import assemble_features, col, double_sql
from fitframe.operators.ordering import with_running_totals
from fitframe.runtime.frames import checkpoint

_SUM_COLUMNS = ("g", "h", "n")


@dataclass
class Node:
    """A node's gradient sum, Hessian sum and row count, plus its split if it is an internal node."""

    g: float
    h: float
    n: int
    feature: int | None = None
    threshold: float | None = None
    value: float | None = None


Tree = dict[int, Node]


def fit_gini_tree(
    df: DataFrame, features: Sequence[str], label: str, depth: int, min_leaf: int = 1
) -> Tree:
    """Fit a Gini tree for a 0/1 label on rows with no missing values. Each node's ``value`` is its positive rate.

    Impurity decreases are rounded to 12 decimals; ties are broken by lowest feature index, then lowest threshold.
    """
    impurity_decrease = F.round(2 * _split_gain(0.0) / F.col("n"), 12)
    split_score = when(
        (least("left_n", "right_n") >= min_leaf) & (impurity_decrease > 0),
        impurity_decrease,
    )
    with _TrainingRows(df, features, label) as rows:
        tree = rows.grow(F.col("label"), lit(1.0), split_score, depth)
        rows.centre_thresholds([tree])
    for node in tree.values():
        node.value = node.g / node.n
    return tree


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    n_trees: int,
    depth: int,
    learning_rate: float,
    l2: float = 1.0,
    min_child_weight: float = 1.0,
    min_gain: float = 1e-6,
) -> list[Tree]:
    """Fit gradient-boosted trees with log loss on rows with no missing values.

    Margins start at 0, and a leaf's ``value`` is its contribution to the margin. Gains are rounded to 9 significant
    digits; ties are broken by lowest feature index, then lowest threshold.
    """
    is_valid = (least("left_h", "right_h") >= min_child_weight) & (
        _split_gain(l2) > min_gain
    )
    split_score = when(is_valid, format_string("%.8e", _split_gain(l2)).cast("double"))
    trees: list[Tree] = []
    with _TrainingRows(df, features, label) as rows:
        for _ in range(n_trees):
            p = sigmoid(
                sum(
                    (
                        _leaf_expression(tree, lambda _, leaf: double_sql(leaf.value))
                        for tree in trees
                    ),
                    lit(0.0),
                )
            )
            trees.append(rows.grow(p - F.col("label"), p * (1 - p), split_score, depth))
            for node in trees[-1].values():
                node.value = (
                    -learning_rate * node.g / (node.h + l2)
                    if node.feature is None
                    else None
                )
        rows.centre_thresholds(trees)
    return trees


def _split_gain(l2: float) -> Column:
    left, right, parent = (
        try_divide(F.col(f"{s}g") ** 2, F.col(f"{s}h") + l2)
        for s in ("left_", "right_", "")
    )
    return left + right - parent


def _leaf_expression(tree: Tree, leaf_sql: Callable[[int, Node], str]) -> Column:
    """Build an expression that routes each row to a leaf and evaluates that leaf's ``leaf_sql``."""

    def build_sql(node_id: int) -> str:
        node = tree[node_id]
        if node.feature is None:
            return leaf_sql(node_id, node)
        return f"if(x[{node.feature}] <= {double_sql(node.threshold)}, {build_sql(2 * node_id)}, {build_sql(2 * node_id + 1)})"

    return expr(build_sql(1) if tree else "null")


def _leaf_number(tree: Tree) -> Column:
    return _leaf_expression(tree, lambda node_id, _: str(node_id))


class _TrainingRows:
    """Cached ``(x, label)`` training rows, scanned at every tree level."""

    def __init__(self, df: DataFrame, features: Sequence[str], label: str):
        self._rows = checkpoint(
            df.select(
                assemble_features(features).alias("x"),
                col(label).cast("double").alias("label"),
            )
        )
        exploded_df = self._rows.persist().select(
            posexplode("x").alias("feature", "value")
        )
        cardinality_df = exploded_df.groupBy("feature").agg(
            approx_count_distinct("value").alias("values")
        )
        self._most_values = cardinality_df.agg(F.max("values")).first()[0] or 0

    def __enter__(self) -> _TrainingRows:
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def grow(
        self, gradient: Column, hessian: Column, split_score: Column, depth: int
    ) -> Tree:
        """Grow one tree, using the largest feature value in each left child as a provisional threshold."""
        gradients_df = self._rows.select("x", gradient.alias("g"), hessian.alias("h"))
        root = Node(*gradients_df.agg(F.sum("g"), F.sum("h"), count("*")).first())
        tree: Tree = {1: root} if root.n else {}
        for level in range(depth):
            level_nodes = {
                node_id: node for node_id, node in tree.items() if node_id >= 2**level
            }
            if not level_nodes:
                break
            routed_df = gradients_df.withColumn("node", _leaf_number(tree)).filter(
                F.col("node") >= 2**level
            )
            for node_id, split in self._best_cuts(
                routed_df, level_nodes, split_score
            ).collect():
                node = tree[node_id]
                node.feature, node.threshold = split.feature, split.value
                tree[2 * node_id] = Node(split.left_g, split.left_h, split.left_n)
                tree[2 * node_id + 1] = Node(
                    node.g - split.left_g, node.h - split.left_h, node.n - split.left_n
                )
        return tree

    def centre_thresholds(self, trees: Sequence[Tree]) -> None:
        """Move each threshold to the midpoint of the adjacent feature values in its node, in one scan for all trees."""
        internal_nodes, next_values = [], []
        for index, tree in enumerate(trees):
            for node_id, node in tree.items():
                if node.feature is not None:
                    right_prefix = bin(2 * node_id + 1)
                    goes_right = F.col(f"leaf_{index}").isin(
                        [leaf for leaf in tree if bin(leaf).startswith(right_prefix)]
                    )
                    internal_nodes.append(node)
                    next_values.append(
                        F.min(when(goes_right, F.col("x")[node.feature]))
                    )
        if internal_nodes:
            routed_df = self._rows.withColumns(
                {
                    f"leaf_{index}": _leaf_number(tree)
                    for index, tree in enumerate(trees)
                }
            )
            for node, next_value in zip(
                internal_nodes, routed_df.agg(*next_values).first()
            ):
                node.threshold = (node.threshold + next_value) / 2

    def _best_cuts(
        self, routed_df: DataFrame, nodes: Tree, split_score: Column
    ) -> DataFrame:
        """Return the highest-scoring split per node, omitting nodes with no valid split."""
        exploded_df = routed_df.select(
            "node", "g", "h", posexplode("x").alias("feature", "value")
        )
        value_sums_df = exploded_df.groupBy("node", "feature", "value").agg(
            F.sum("g").alias("own_g"),
            F.sum("h").alias("own_h"),
            count("*").alias("own_n"),
        )
        running_total_cols = {f"below_{name}": f"own_{name}" for name in _SUM_COLUMNS}
        node_sums_sql = ", ".join(
            f"{n}, struct({double_sql(s.g)} g, {double_sql(s.h)} h, {s.n}L n)"
            for n, s in nodes.items()
        )
        splits_df = (
            with_running_totals(
                value_sums_df,
                running_total_cols,
                ["value"],
                ["node", "feature"],
                self._most_values,
            )
            .withColumns(
                {
                    name: expr(f"map({node_sums_sql})[node].{name}")
                    for name in _SUM_COLUMNS
                }
            )
            .withColumns(
                {
                    f"left_{name}": F.col(f"below_{name}") + F.col(f"own_{name}")
                    for name in _SUM_COLUMNS
                }
            )
            .withColumns(
                {
                    f"right_{name}": F.col(name) - F.col(f"left_{name}")
                    for name in _SUM_COLUMNS
                }
            )
            .withColumn("rank", -split_score)
            .filter("right_n > 0 and rank is not null")
        )
        return splits_df.groupBy("node").agg(
            F.min(struct("rank", "feature", "value", "left_g", "left_h", "left_n"))
        )
