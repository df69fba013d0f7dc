"""Sample sources to target mixture weights by thresholding a hash of the document key.

Each source is repeated in full as many times as fits in its target, and documents whose hash is below a threshold get
one extra copy. The threshold comes from a histogram of sizes by source and hash bucket, refining only the bucket that
contains the boundary. Documents are never sorted or shuffled, and skewed sources are aggregated map-side.

Thresholds are nested: the mix for a smaller budget is a subset of the mix for any larger one. Documents are never
truncated, so a source misses its target by at most half a document.

A null source is treated like any other, null text has size 0, and sources of size 0 are not sampled. Rows with the
same key, or with a null key and the same text, are all counted and are sampled together. Empty input produces an
empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fitframe.functions.columns import col
from fitframe.llm.texts import unique_column_name, word_count
from fitframe.runtime.frames import checkpoint, collect_at_most, create_small_dataframe

MAX_SOURCES = 200_000
HASH_BITS, BUCKET_BITS = 60, 12
Source = str | None


@dataclass(frozen=True)
class MixSettings:
    """The input columns, text size function and sampling seed for a mix."""

    key: str = "doc_id"
    text: str = "text"
    source: str = "source"
    size: Callable[[str], Column] = word_count
    seed: int = 0

    def draw(self) -> Column:
        """Return each row's deterministic sampling hash in ``[0, 2 ** HASH_BITS)``."""
        hash_cols = [
            col(self.key),
            when(col(self.key).isNull(), col(self.text).cast("string")),
        ]
        return shiftrightunsigned(xxhash64(lit(self.seed), *hash_cols), 64 - HASH_BITS)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. ``quotas`` has one row per source, so at most ``MAX_SOURCES`` rows."""

    census: CorpusStats
    quotas: DataFrame

    def decisions(self) -> DataFrame:
        """Return the key, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each corpus row."""
        df = self.census.rows.join(broadcast(self.quotas), expr("source <=> name"))
        copies = _copies(F.col("draw"), struct("passes", "threshold")).alias("copies")
        return df.select(
            F.col("id").alias(self.census.layout.key),
            "source",
            "size",
            "source_size",
            "target",
            copies,
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the planned number of copies of each row, with the same columns. Unknown sources are dropped."""
        settings = self.census.layout
        quota_col = unique_column_name(docs, "quota")
        quotas_df = broadcast(self.quotas.select(struct("*").alias(quota_col)))
        joined_df = docs.join(
            quotas_df,
            col(settings.source).cast("string").eqNullSafe(col(quota_col)["name"]),
        )
        repeats = array_repeat(lit(0), _copies(settings.draw(), col(quota_col)))
        return joined_df.withColumn(quota_col, explode(repeats)).drop(quota_col)


@dataclass(frozen=True)
class CorpusStats:
    """Per-document sizes and sampling hashes, plus total sizes by source (in code point order, null last)."""

    layout: MixSettings
    rows: DataFrame
    sizes: dict[Source, int]

    @classmethod
    def take(
        cls, docs: DataFrame, settings: MixSettings = MixSettings()
    ) -> CorpusStats:
        """Scan the text once to compute the stats that all later passes use. Fails above ``MAX_SOURCES`` sources."""
        source = col(settings.source).cast("string")
        size = coalesce(settings.size(settings.text), lit(0)).cast("long")
        stats_df = docs.select(col(settings.key), source, size, settings.draw())
        stats_df = checkpoint(stats_df.toDF("id", "source", "size", "draw"))
        sizes = collect_at_most(
            stats_df.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
        )
        return cls(
            settings,
            stats_df,
            dict(sorted(sizes, key=lambda item: (item[0] is None, item[0]))),
        )

    def mix(
        self, weights: Mapping[Source, float], budget: float, max_repeats: float = 1
    ) -> MixPlan:
        """Split ``budget`` using ``allocate_budget`` and compute each source's sampling threshold."""
        return self.nested_mixes(weights, [budget], max_repeats)[0]

    def nested_mixes(
        self,
        weights: Mapping[Source, float],
        budgets: Sequence[float],
        max_repeats: float,
    ) -> list[MixPlan]:
        """Return one plan per budget, all computed in the same passes over the data."""
        allocations = [
            allocate_budget(self.sizes, weights, budget, max_repeats)
            for budget in budgets
        ]
        splits = [
            {name: divmod(target, self.sizes[name] or 1) for name, target in a.items()}
            for a in allocations
        ]
        thresholds = self._thresholds(
            [(name, rem) for split in splits for name, (_, rem) in split.items() if rem]
        )
        schema = (
            "name string, source_size long, target double, passes int, threshold long"
        )
        plans = []
        for allocation, split in zip(allocations, splits):
            quotas = [
                (
                    name,
                    self.sizes[name],
                    float(allocation[name]),
                    full_passes,
                    thresholds.get((name, rem), 0),
                )
                for name, (full_passes, rem) in split.items()
            ]
            plans.append(
                MixPlan(
                    self, create_small_dataframe(self.rows.sparkSession, quotas, schema)
                )
            )
        return plans

    def _thresholds(
        self, amounts: Sequence[tuple[Source, Fraction]]
    ) -> dict[tuple[Source, Fraction], int]:
        """For each ``(source, amount)``, find the hash threshold whose cumulative size is closest to the amount."""
        thresholds = {}
        searches = [
            (search_id, name, math.floor(amount), 0, 0)
            for search_id, (name, amount) in enumerate(amounts)
        ]
        shift = HASH_BITS
        while searches:
            shift -= BUCKET_BITS
            boundaries = self._boundary_buckets(searches, shift)
            searches = []
            for (
                search_id,
                bucket,
                size_before,
                bucket_size,
                min_hash,
                max_hash,
            ) in boundaries:
                name, amount = amounts[search_id]
                if min_hash == max_hash:
                    thresholds[name, amount] = min_hash + (
                        2 * (amount - size_before) >= bucket_size
                    )
                else:
                    searches.append(
                        (search_id, name, math.floor(amount), bucket, size_before)
                    )
        return thresholds

    def _boundary_buckets(self, searches: list[tuple], shift: int) -> list[tuple]:
        """Subdivide each search's bucket and return the sub-bucket where cumulative size first exceeds the amount."""
        schema = "number int, name string, amount long, parent long, passed long"
        searches_df = broadcast(
            create_small_dataframe(self.rows.sparkSession, searches, schema)
        )
        join_condition = expr("source <=> name") & (
            shiftright("draw", shift + BUCKET_BITS) == F.col("parent")
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy("number").orderBy("bucket")
        )
        boundaries_df = (
            self.rows.join(searches_df, join_condition)
            .groupBy(
                "number", "amount", "passed", shiftright("draw", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("before", F.col("passed") + cumulative_size - F.col("size"))
            .filter("before <= amount and amount < before + size")
            .select("number", "bucket", "before", "size", "lowest", "highest")
        )
        return collect_at_most(boundaries_df, len(searches), "boundary buckets")


def allocate_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: float,
) -> dict[Source, Fraction]:
    """Allocate a budget by weight, capping each source at ``max_repeats`` times its size and redistributing the excess.

    Sources without a positive weight get nothing. Any budget left once all sources are capped stays unallocated.
    """
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget_left = Fraction(budget)
    weight_left = sum(active_weights.values())
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        targets[name] = min(
            budget_left * active_weights[name] / weight_left,
            Fraction(max_repeats) * sizes[name],
        )
        budget_left = budget_left - targets[name]
        weight_left = weight_left - active_weights[name]
    return targets


def _copies(sampling_hash: Column, quota: Column) -> Column:
    return quota["passes"] + (sampling_hash < quota["threshold"]).cast("int")
