"""Production settings for the operators, shared by the reports and the corpus pipeline."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from fitframe.llm.mixing import CorpusStats, MixPlan
from fitframe.llm.quality import QualityClassifier, QualityModel
from fitframe.llm.simhash import SimHash

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
NEAR_DEDUP_SETTINGS = SimHash(shingle_words=4, radius=4, seed=42)
QUALITY_THRESHOLD, QUALITY_FOLDS = 0.3, 5
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2


def is_held_out() -> Column:
    """Return true for the 20% of documents held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % QUALITY_FOLDS == 0


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier to predict ``labels.quality``, excluding the holdout set."""
    return QualityClassifier().fit(docs, labels.filter(~is_held_out()))


def plan_mix(docs: DataFrame) -> MixPlan:
    """Allocate 150% of the total word count across sources, cycling weights 3, 1, 2, with at most 2x upsampling."""
    stats = CorpusStats.take(docs)
    weights = dict(zip(stats.sizes, cycle(SOURCE_WEIGHTS)))
    return stats.mix(weights, BUDGET_SHARE * sum(stats.sizes.values()), MAX_REPEATS)
