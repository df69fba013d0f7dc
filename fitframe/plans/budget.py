"""Compute budgets for model training and hyperparameter tuning.

Jobs declare their full settings: hundreds of trials, thousands of trees, hundreds of epochs. Every tree level and
every gradient step scans the training data, so a full search is slow even on a small dataset. A budget caps these
settings but never downsamples the data, and each job saves the settings it actually used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from fitframe.models.perceptron import Perceptron
from fitframe.models.trees.ensembles import AdaBoost, Booster, Forest
from fitframe.models.trees.growth import MAX_MODEL_LEAVES
from fitframe.operators.selection import Integer, SearchSpace

MAX_SCALED_LEARNING_RATE = 0.5
MAX_DESCENT_SPEEDUP = 40


@dataclass(frozen=True)
class Budget:
    """Upper limits on training and tuning settings. All but ``model_leaves`` are unlimited by default.

    ``model_leaves`` caps the total number of leaves across a model's trees. It defaults to the supported maximum,
    which only affects deep trees on large tables, where training would otherwise fail.
    """

    trials: float = math.inf
    forest_trees: float = math.inf
    forest_depth: float = math.inf
    boosted_trees: float = math.inf
    boosted_depth: float = math.inf
    descent_steps: float = math.inf
    epochs: float = math.inf
    model_leaves: int = MAX_MODEL_LEAVES

    def limit_trees[Settings: (Forest, Booster, AdaBoost)](
        self, settings: Settings
    ) -> Settings:
        """Cap an ensemble's number of trees, tree depth and leaves per tree."""
        limits = self._tree_limits(settings)
        tree_params = settings.shape
        n_trees = min(settings.trees, limits["trees"])
        max_leaves = min(
            tree_params.max_leaves or math.inf, max(self.model_leaves // n_trees, 2)
        )
        depth = min(
            tree_params.depth,
            limits["depth"],
            max_leaves.bit_length() - 1 if tree_params.symmetric else math.inf,
        )
        tree_params = replace(
            tree_params,
            depth=depth,
            max_leaves=max_leaves if max_leaves < 2**depth else None,
        )
        return replace(settings, trees=n_trees, shape=tree_params)

    def scale_space(
        self, settings: Forest | Booster, space: SearchSpace
    ) -> SearchSpace:
        """Replace over-budget tree count and depth ranges with ``[limit / 2, limit]``, so that trials still vary."""
        limits = self._tree_limits(settings)
        over_budget = [
            name for name in limits if name in space and space[name].high > limits[name]
        ]
        return {
            **space,
            **{
                name: Integer(math.ceil(limits[name] / 2), limits[name])
                for name in over_budget
            },
        }

    def condense_trees[Settings: (Forest, Booster, AdaBoost)](
        self, settings: Settings
    ) -> Settings:
        """Apply ``limit_trees`` and scale up a booster's learning rate to compensate for having fewer trees.

        The rate is never increased beyond ``MAX_SCALED_LEARNING_RATE``.
        """
        capped = self.limit_trees(settings)
        if not isinstance(settings, Booster):
            return capped
        scaled_rate = min(
            settings.rate * settings.trees / capped.trees, MAX_SCALED_LEARNING_RATE
        )
        return replace(capped, rate=max(settings.rate, scaled_rate))

    def limit_epochs(self, settings: Perceptron) -> Perceptron:
        """Cap the number of epochs for mini-batch training."""
        return replace(settings, epochs=min(settings.epochs, self.epochs))

    def shorten_descent(self, settings: Perceptron) -> Perceptron:
        """Cap the number of full-batch gradient descent steps and scale up the learning rate by the same factor.

        The learning rate multiplier is limited to ``MAX_DESCENT_SPEEDUP``.
        """
        steps = min(settings.epochs, self.descent_steps)
        return replace(
            settings,
            epochs=steps,
            rate=settings.rate * min(settings.epochs / steps, MAX_DESCENT_SPEEDUP),
        )

    def _tree_limits(self, settings: Forest | Booster | AdaBoost) -> dict[str, float]:
        if isinstance(settings, Forest):
            return {"trees": self.forest_trees, "depth": self.forest_depth}
        return {"trees": self.boosted_trees, "depth": self.boosted_depth}


FULL_BUDGET = Budget()
# Forest trees are trained in parallel, but boosting needs a separate scan for each level of each tree. A study
# fits every model eleven times, so its budget allows fewer boosted trees and fewer leaves.
STUDY_BUDGET = Budget(boosted_trees=16, boosted_depth=6, model_leaves=1 << 19)
QUICK_BUDGET = Budget(
    trials=4,
    forest_trees=20,
    forest_depth=8,
    boosted_trees=12,
    boosted_depth=3,
    descent_steps=50,
    epochs=10,
)
