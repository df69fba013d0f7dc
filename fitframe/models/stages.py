"""``pyspark.ml`` stages for fitframe preprocessing and models, compatible with MLlib pipelines and persistence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from fitframe.models.logistic import Logistic
from fitframe.models.perceptron import Perceptron
from fitframe.models.scoring import (
    class_probabilities,
    predicted_value,
    with_predicted_class,
)
from fitframe.models.trees.binned import BinnedSet
from fitframe.models.trees.ensembles import AdaBoost, Booster, Forest
from fitframe.operators.features import Featurizer
from fitframe.operators.reshape import union_all
from fitframe.runtime.session import run_concurrently
from fitframe.runtime.training import TrainingSet
from fitframe.sources import model_json


class _JsonState(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Stores a stage's state in a single JSON ``Param`` so that MLlib can copy and save it."""

    state = Param(Params._dummy(), "state", "the settings or the fitted state, as JSON")

    def __init__(self, **state: Any):
        super().__init__()
        self.set(self.state, model_json.dumps(state))

    def contents(self) -> dict[str, Any]:
        """Return the deserialized state."""
        return model_json.loads(self.getOrDefault(self.state))


class FeaturizerEstimator(Estimator, _JsonState):
    """Fits a ``Featurizer``; the fitted stage adds the vector column ``features``."""

    def __init__(
        self,
        scaled: Sequence[str] = (),
        categorical: Sequence[str] = (),
        unchanged: Sequence[str] = (),
    ):
        super().__init__(scaled=scaled, categorical=categorical, unchanged=unchanged)

    def _fit(self, dataset: DataFrame) -> FeaturizerModel:
        return FeaturizerModel(featurizer=Featurizer.fit(dataset, **self.contents()))


class FeaturizerModel(Model, _JsonState):
    """Model fitted by ``FeaturizerEstimator``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "features", array_to_vector(self.contents()["featurizer"].vector())
        )


class PredictorEstimator(Estimator, _JsonState):
    """Fits a model on the vector column ``features``; the fitted stage adds ``prediction``.

    Logistic models and neural network classifiers predict the most likely class and also add ``probabilities`` and
    ``probability``. Other models predict a numeric value: for trees on a 0/1 label, the probability of class 1.
    """

    def __init__(
        self,
        settings: Logistic | Perceptron | Forest | Booster | AdaBoost | None = None,
        key: str = "id",
        label: str = "label",
    ):
        super().__init__(settings=settings, key=key, label=label)

    def _fit(self, dataset: DataFrame) -> PredictorModel:
        settings, key, label = self.contents().values()
        training_set_cls = (
            BinnedSet
            if isinstance(settings, (Forest, Booster, AdaBoost))
            else TrainingSet
        )
        with training_set_cls(
            dataset, key, vector_to_array("features"), label=label
        ) as data:
            model = data.fit(settings.learner(data))
        return PredictorModel(
            model=model, has_classes=getattr(settings, "n_classes", None) is not None
        )


class PredictorModel(Model, _JsonState):
    """Model fitted by ``PredictorEstimator``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        (model, has_classes), features = self.contents().values(), vector_to_array(
            "features"
        )
        if has_classes:
            return with_predicted_class(dataset, class_probabilities(model, features))
        return dataset.withColumn("prediction", predicted_value(model, features))


def transform_out_of_fold(estimator: Estimator, df: DataFrame, folds: int) -> DataFrame:
    """Transform each ``fold`` with an MLlib estimator or pipeline fitted on the other folds.

    Preprocessing stages are also refitted per fold to prevent data leakage. Group a metric by ``fold`` for
    cross-validation, or fit a second model on the result for stacking.
    """

    def transform_fold(fold: int) -> DataFrame:
        return estimator.fit(df.filter(df["fold"] != fold)).transform(
            df.filter(df["fold"] == fold)
        )

    return union_all(
        run_concurrently(
            df.sparkSession, *[partial(transform_fold, fold) for fold in range(folds)]
        )
    )
