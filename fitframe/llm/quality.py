"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Labelled examples are hash-partitioned into a fixed number of shards. In each epoch, every shard runs one online pass
from the shared state, and the resulting states are averaged. Shard assignment and ordering are hash-based, so training
is deterministic. Scoring is one sparse dot product per text, needs no shuffle, and depends only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from fitframe.functions.columns import col
from fitframe.llm.ngrams import SparseRows, hashed_ngrams
from fitframe.llm.texts import clean_text
from fitframe.runtime.arrow import map_batches, sliced_udf, slices
from fitframe.runtime.frames import checkpoint


@dataclass(frozen=True)
class QualityModel:
    """A trained model with weights for ``2 ** bits`` hash buckets of n-grams up to ``longest`` words long."""

    weights: np.ndarray
    intercept: float
    bits: int
    longest: int

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null or empty text is scored by the intercept alone."""
        return sliced_udf(lambda: self.score_batch, "double")(clean_text(text))

    def keep(self, docs: DataFrame, threshold: float, text: str = "text") -> DataFrame:
        """Filter to rows scoring at least ``threshold``, preserving duplicates and the input schema."""
        return docs.filter(self.score(text) >= threshold)

    def score_batch(self, texts: pa.StringArray) -> pa.DoubleArray:
        """Score a batch of texts within a task."""
        return pa.array(
            _sigmoid(
                hashed_ngrams(texts, self.bits, self.longest).dot(self.weights)
                + self.intercept
            )
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with per-coordinate learning rates (McMahan et al., 2013).

    The state array has two rows: the adjusted gradient sums and the sums of squared gradients. Its last column is
    for the intercept. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights minimizing the regularized loss so far; exactly 0 where ``abs(gradient sum) <= l1``."""
        grad_sums, sq_sums = state
        return (grad_sums.clip(-self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the state in place, one example at a time."""
        for (start, end), label in zip(pairwise(features.offsets), labels):
            indexes = np.append(features.indexes[start:end], -1)
            values = np.append(features.values[start:end], 1.0)
            grad_sums, sq_sums = active_state = state.take(indexes, axis=1)
            weights = self.weights(active_state)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            new_sq_sums = sq_sums + gradient**2
            state[0, indexes] = (
                grad_sums
                + gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
            )
            state[1, indexes] = new_sq_sums


@dataclass(frozen=True)
class QualityClassifier:
    """Training configuration for the quality model.

    Attributes:
        max_examples: maximum number of labelled documents to train on; larger inputs are sampled by key hash.
        epochs: number of training passes; shard states are averaged after each one.
        min_updates: minimum updates per shard and epoch; a smaller shard replays its examples to reach it.
        shards: maximum number of parallel training tasks.
    """

    bits: int = 18
    longest: int = 2
    max_examples: int = 50_000
    epochs: int = 2
    min_updates: int = 2_000
    shards: int = 8
    optimizer: Ftrl = Ftrl()

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        label: str = "quality",
    ) -> QualityModel:
        """Train on the documents whose key is labelled 0 or 1 in ``labels``; other columns are ignored.

        Null keys and other label values are skipped. Duplicate keys are merged into one example with the minimum text
        and the mean label. With no training examples, every score is 0.5.
        """
        examples = self._examples(docs, labels, key, text, label)
        state = np.zeros((2, (1 << self.bits) + 1), np.float32)
        for _ in range(self.epochs):
            results = map_batches(
                examples, partial(self._learn_shard, state), "shard int, state binary"
            ).toArrow()
            shard_states = [
                np.frombuffer(blob.as_buffer(), np.float32)
                for blob in results.sort_by("shard")["state"]
            ]
            state = (
                np.mean(shard_states, axis=0).reshape(state.shape)
                if shard_states
                else state
            )
        weights = self.optimizer.weights(state)
        return QualityModel(weights[:-1], float(weights[-1]), self.bits, self.longest)

    def _examples(
        self, docs: DataFrame, labels: DataFrame, key: str, text: str, label: str
    ) -> DataFrame:
        """Return ``(text, label)`` with one partition per shard. Only the texts of sampled keys are shuffled."""
        texts = docs.select(col(key).alias("id"), col(text).alias("text"))
        labelled = labels.select(
            col(key).alias("id"), col(label).cast("double").alias("label")
        ).filter("label in (0, 1)")
        labelled = (
            labelled.groupBy("id")
            .agg(avg("label").alias("label"))
            .join(texts.select("id").distinct(), "id")
        )
        sampled = checkpoint(
            labelled.orderBy(xxhash64("id"), "id").limit(self.max_examples)
        )
        n_shards = min(max(sampled.count() // self.min_updates, 1), self.shards)
        examples = texts.join(broadcast(sampled), "id").groupBy("id", "label")
        examples = examples.agg(F.min(clean_text("text")).alias("text")).withColumn(
            "draw", xxhash64(lit(1), "id")
        )
        partitioned = examples.repartitionById(
            n_shards, pmod("draw", lit(n_shards)).cast("int")
        )
        return checkpoint(
            partitioned.sortWithinPartitions("draw", "id").select("text", "label")
        )

    def _learn_shard(
        self, initial_state: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        state = initial_state.astype(np.float64)
        n_examples = 0
        replay_buffer = []
        for chunk in (chunk for batch in batches for chunk in slices(batch)):
            examples = (
                hashed_ngrams(chunk["text"], self.bits, self.longest),
                chunk["label"].to_numpy(),
            )
            self.optimizer.learn(state, *examples)
            n_examples += len(chunk)
            replay_buffer = (
                [*replay_buffer, examples] if n_examples < self.min_updates else []
            )
        if n_examples:
            for examples in replay_buffer * (
                math.ceil(self.min_updates / n_examples) - 1
            ):
                self.optimizer.learn(state, *examples)
            shard_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {"shard": shard_id, "state": [state.astype(np.float32).tobytes()]}
            )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin))
