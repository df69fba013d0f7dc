"""Test BM25 search against a brute-force reference that scores every document."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fitframe.llm import reports
from fitframe.llm.bm25 import TextIndex
from fitframe.llm.pretokenize import alphanumeric_runs
from fitframe.llm.wand import TopK, PostingLists
from fitframe.operators import joins
from fitframe.sources.store import Store
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_texts


def terms(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{N}]+", "".join(character.lower()[0] for character in text or "")
    )


def assert_matches_brute_force_ranking(
    actual_df, docs: list[tuple], queries: dict[int, str], k: int
) -> None:
    doc_term_counts, inverted_index, expected = (
        [Counter(terms(text)) for _, text in docs],
        defaultdict(list),
        [],
    )
    lengths = np.array([term_counts.total() for term_counts in doc_term_counts])
    norms = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    for doc_index, term_counts in enumerate(doc_term_counts):
        for term, count in term_counts.items():
            inverted_index[term].append(
                (doc_index, count * 2.2 / (count + norms[doc_index]))
            )
    for query_id, text in sorted(queries.items()):
        scores = defaultdict(float)
        for postings in (inverted_index[term] for term in set(terms(text))):
            for doc_index, tf_weight in postings:
                scores[doc_index] += (
                    math.log(
                        1 + (len(docs) - len(postings) + 0.5) / (len(postings) + 0.5)
                    )
                    * tf_weight
                )
        ranked = sorted(
            (-round(score, 9), docs[doc_index][0])
            for doc_index, score in scores.items()
        )[:k]
        expected += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(ranked, 1)
        ]
    rows = sorted(actual_df.collect())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert [row.score for row in rows] == pytest.approx(
        [row[3] for row in expected], rel=1e-7, abs=1e-8
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9 _-\0\n\xa0é\u0301½٣日—𝔘👩")))
@example([text or "" for text in EDGE_CASE_TEXTS])
def test_alphanumeric_runs_match_regex_per_text(texts):
    actual = alphanumeric_runs(pa.array(["before", *texts], pa.string())[1:])
    assert actual.to_pylist() == [
        regex.findall(r"[\p{L}\p{N}]+", text) for text in texts
    ]


def test_report_matches_brute_force(spark, corpus):
    texts = read_texts(corpus)
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 50 == 0}
    assert_matches_brute_force_ranking(
        reports.similar_documents(spark, corpus), list(texts.items()), queries, 10
    )


def test_breaks_ties_by_id_across_shards_and_query_blocks(spark, tmp_path):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = [
        " ".join(rng.choices(words, range(60, 0, -1), k=rng.randrange(30)))
        for _ in range(400)
    ]
    texts += [texts[7]] * 200 + [None, "rare", "rare"]
    doc_ids = [*rng.sample(range(1000), 601), 2000, 2000]
    store = Store(spark, str(tmp_path))
    queries = dict(enumerate([*texts[:25], None, "?!", "unknown", "RARE"]))
    TextIndex.build(
        documents(spark, [*texts, "rare"], [*doc_ids, None]), store, shard_bytes=1500
    )
    queries_df = documents(
        spark, [*queries.values(), queries[3], "w1"], [*queries, 3, None]
    )
    actual_df = TextIndex.load(store).search(queries_df, 5, terms_per_block=100)
    assert_matches_brute_force_ranking(actual_df, list(zip(doc_ids, texts)), queries, 5)


def test_salts_hot_query_term_when_vocabulary_is_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 10)
    texts = [f"common w{i % 7} v{i % 11}" for i in range(90)]
    docs_df = documents(spark, texts, list(range(90)))
    actual_df = TextIndex.build(docs_df, Store(spark, str(tmp_path))).search(docs_df, 3)
    assert_matches_brute_force_ranking(
        actual_df, list(enumerate(texts)), dict(enumerate(texts)), 3
    )


def test_block_max_pruning_skips_full_scoring_for_most_documents():
    rng = np.random.default_rng(6)
    term_probabilities = np.array([0.9, 0.6, 0.3, 0.2, 0.02, 0.01])[:, None]
    has_term = rng.random((6, 20_000)) < term_probabilities
    scores = (
        np.ceil(-1e6 * np.log(term_probabilities) * rng.random(has_term.shape))
        * has_term
    )
    doc_ids, top_k = np.arange(20_000), TopK(10)
    posting_lists = PostingLists(
        doc_ids,
        np.append(0, has_term.sum(axis=1).cumsum()),
        has_term.nonzero()[1],
        scores[has_term],
    )
    posting_lists.search(np.arange(6), top_k)
    assert (
        top_k.ids.tolist()
        == np.argsort(-scores.sum(axis=0), kind="stable")[:10].tolist()
    )
    assert posting_lists.scored < 1000


def test_empty_table(spark, empty):
    assert reports.similar_documents(spark, empty).collect() == []
