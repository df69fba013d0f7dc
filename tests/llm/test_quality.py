"""Tests for the quality classifier: holdout accuracy, and components compared with reference implementations."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from fitframe.llm import recipes, reports
from fitframe.llm.ngrams import hashed_ngrams
from fitframe.llm.quality import Ftrl, QualityClassifier
from fitframe.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents, read_texts


def test_classifies_holdout_documents_without_label_leakage(spark, corpus):
    scored = collect_by_key(reports.quality_scores(spark, corpus))
    texts = read_texts(corpus)
    assert scored.keys() == texts.keys()
    for key, (held_out, score, predicted) in scored.items():
        assert (
            held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    holdout = [
        row
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if scored[row["doc_id"]][0]
    ]
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        assert (
            np.mean(
                [
                    scored[row["doc_id"]][2] == label
                    for row in holdout
                    if row["quality"] == label
                ]
            )
            >= min_recall
        )

    flipped_labels = when(recipes.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    docs = (
        read_table(spark, corpus, "documents").select("doc_id", "text").repartition(5)
    )
    model = recipes.fit_quality_model(
        docs, read_table(spark, corpus, "labels").withColumn("quality", flipped_labels)
    )
    assert model.score_batch(pa.array(texts.values())).to_pylist() == [
        scored[key][1] for key in texts
    ]


def test_sharded_training_on_bounded_sample_handles_dirty_rows(spark):
    # Synthetic prose and spam.
    texts = [
        f"a calm sentence number {key}." if key % 2 else f"BUY!! NOW!! {key}$$$"
        for key in range(200)
    ]
    docs = documents(
        spark, [*texts, texts[1], texts[3], None], [*range(200), 1, None, 201]
    )
    labels = [
        *((key, key % 2) for key in range(400)),
        (1, 1),
        (3, None),
        (5, 7),
        (None, 0),
    ]
    classifier = QualityClassifier(bits=12, max_examples=120, min_updates=30, shards=3)
    filtered_df = classifier.fit(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    ).keep(docs, 0.5)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.text for row in filtered_df.collect() if row.text) == sorted(
        [*texts[1::2], texts[1], texts[3]]
    )


def test_ngram_vectors_are_normalized_and_batch_independent():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    batched = hashed_ngrams(pa.array(texts), 20, 3)
    for text, start, end in zip(texts, batched.offsets, batched.offsets[1:]):
        single = hashed_ngrams(pa.array([text]), 20, 3)
        assert np.array_equal(single.indexes, batched.indexes[start:end])
        assert np.array_equal(single.values, batched.values[start:end])
        assert (single.values**2).sum() == pytest.approx(1.0 if text.strip() else 0.0)


def test_counts_word_and_word_shape_ngrams():
    features = hashed_ngrams(
        pa.array(["interpretation interpretative interpretation interpretative"]), 30, 2
    )
    words = [2, 2]
    word_bigrams = [2, 1]
    shapes = [4]
    shape_bigrams = [3]
    assert sorted(features.values**2 * 14) == pytest.approx(
        sorted(words + word_bigrams + shapes + shape_bigrams)
    )


def test_ftrl_updates_match_published_algorithm():
    features = hashed_ngrams(pa.array(["a b a", "B! c", "", "a c c"] * 5), 6, 2)
    labels = np.array([1, 0, 1, 0] * 5)
    ftrl = Ftrl()
    state = np.zeros((2, 65))
    z = defaultdict(float)
    n = defaultdict(float)

    def get_weight(i: int) -> float:
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0.0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for start, end, label in zip(features.offsets, features.offsets[1:], labels):
        example = dict(zip(features.indexes[start:end], features.values[start:end])) | {
            64: 1.0
        }
        error = (
            1 / (1 + math.exp(-sum(get_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / ftrl.alpha * get_weight(i)
            n[i] += (error * x) ** 2
    ftrl.learn(state, features, labels)
    assert ftrl.weights(state) == pytest.approx([get_weight(i) for i in range(65)])


def test_empty_tables(spark, empty):
    assert reports.quality_scores(spark, empty).collect() == []
    docs = documents(spark, ["unlabelled"])
    assert (
        docs.select(
            recipes.fit_quality_model(docs, read_table(spark, empty, "labels")).score()
        ).first()[0]
        == 0.5
    )
