"""Command-line entry point: ``python -m fitframe.llm <report> <data_dir> <output_dir>``."""

from __future__ import annotations

from fitframe.__main__ import main
from fitframe.llm import reports

REPORTS = (
    reports.quality_scores,
    reports.near_duplicates,
    reports.personal_data,
    reports.secrets,
    reports.source_mix,
    reports.bpe_round_trip,
    reports.chat_examples,
    reports.token_shards,
    reports.similar_documents,
    reports.nearest_embeddings,
)

if __name__ == "__main__":
    main(known={report.__name__: report for report in REPORTS})
