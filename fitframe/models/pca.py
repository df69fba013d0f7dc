"""Principal component analysis."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from fitframe.functions.arrays import affine_transform
from fitframe.models.moments import Moments, column_moments
from fitframe.runtime.partials import AggregationRequest
from fitframe.runtime.training import Learner


@dataclass(frozen=True)
class PrincipalAxes:
    """The leading unit-length axes of ``scale * features``, each signed so that its largest loading is positive."""

    scale: float
    means: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Column | str,
        n_components: int = 2,
        scale: float = 1.0,
    ) -> PrincipalAxes:
        """Compute the principal axes in one scan."""
        return cls.from_moments(column_moments(df, features), n_components, scale)

    @classmethod
    def learner(cls, n_features: int, n_components: int = 2) -> Learner[PrincipalAxes]:
        """Compute the principal axes of a ``TrainingSet`` in a scan shared with other learners."""
        result = yield AggregationRequest(
            lambda block: [(0, Moments.of(block["features"]))],
            8 * n_features**2,
            Moments.merge,
        )
        return cls.from_moments(result[0], n_components)

    @classmethod
    def from_moments(
        cls, moments: Moments, n_components: int = 2, scale: float = 1.0
    ) -> PrincipalAxes:
        """Compute the principal axes from the moments of the unscaled features."""
        variances, eigenvectors = np.linalg.eigh(moments.covariance * scale**2)
        axes = eigenvectors.T[::-1][:n_components]
        max_loading_idx = np.abs(axes).round(12).argmax(axis=1)
        signs = np.sign(axes[np.arange(len(axes)), max_loading_idx])
        return cls(
            scale,
            moments.means * scale,
            axes * signs[:, None],
            variances[::-1][:n_components],
        )

    def scores(self, features: Column | str) -> dict[str, Column]:
        """Return the centred scores as the columns ``pc1``, ``pc2`` and so on."""
        scores = affine_transform(
            features, self.axes * self.scale, -self.axes @ self.means
        )
        return {f"pc{axis + 1}": scores[axis] for axis in range(len(self.axes))}
