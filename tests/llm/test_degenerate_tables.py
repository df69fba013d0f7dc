"""Test the text reports and corpus pipeline on documents whose standard columns are all null except the key."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from fitframe.llm import reports
from tests.llm.support import (
    collect_by_key,
    make_documents_table,
    write_data_dir,
    sha256,
)

EMPTY_SHA256 = sha256("")


@pytest.fixture(scope="module")
def nulls(tmp_path_factory):
    labels = pa.table({"doc_id": [0], "quality": pa.nulls(1, pa.int32())})
    return write_data_dir(
        tmp_path_factory.mktemp("nulls"),
        documents=make_documents_table([None, None]),
        labels=labels,
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.bpe_round_trip, (0, EMPTY_SHA256, EMPTY_SHA256)),
        (reports.personal_data, (0, 0, 0, 0, EMPTY_SHA256, "")),
        (reports.secrets, (0, 0, 0, EMPTY_SHA256, "")),
        (reports.near_duplicates, ("0" * 16, 0)),
        (reports.source_mix, (0, 0, 0.0, 0, 0, None)),
    ],
)
def test_reports_treat_null_as_empty_string(spark, nulls, report, expected):
    assert collect_by_key(report(spark, nulls)) == {0: expected, 1: expected}


def test_null_input_yields_default_or_empty_results(spark, nulls):
    assert collect_by_key(reports.quality_scores(spark, nulls).drop("held_out")) == {
        0: (0.5, 1),
        1: (0.5, 1),
    }
    assert collect_by_key(reports.token_shards(spark, nulls).drop("ids_crc32")) == {
        0: (0, 1),
        1: (1, 1),
    }
    assert (
        reports.similar_documents(spark, nulls).collect()
        == corpus_pipeline.run_pipeline(spark, nulls).collect()
        == []
    )
