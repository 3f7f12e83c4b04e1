"""Model fit specifications, evaluation metrics, and training on a single block of rows."""

import time
from collections import deque
from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

import numpy as np

from meshwatch.learning.binning import Binning
from meshwatch.learning.blocks import Block
from meshwatch.learning.boosting import BatchedRegressors
from meshwatch.learning.ensemble import ScoreAccumulator, Trees
from meshwatch.learning.recipes import Recipe


@dataclass(frozen=True)
class Errors:
    """Evaluation statistics for a model on a set of rows. Instances can be merged with ``+``.

    ``support``, ``predicted`` and ``correct`` hold the actual, predicted and true positive counts per class.
    ``exact`` counts the predictions that round to their label, and ``squared`` is the sum of squared errors.
    """

    support: np.ndarray
    predicted: np.ndarray
    correct: np.ndarray
    exact: int
    squared: float

    @classmethod
    def of(cls, labels: np.ndarray, preds: np.ndarray, num_classes: int) -> "Errors":
        """Compare predictions with labels, rounding both to the nearest class index for per-class counts."""
        y_true, y_pred = (
            np.rint(values).clip(0, num_classes - 1).astype(int)
            for values in (labels, preds)
        )
        counts = (
            np.bincount(y, minlength=num_classes)
            for y in (y_true, y_pred, y_true[y_true == y_pred])
        )
        return cls(
            *counts,
            int((np.rint(preds) == labels).sum()),
            float(np.square(preds - labels).sum()),
        )

    def __add__(self, other: "Errors") -> "Errors":
        return Errors(*map(sum, zip(vars(self).values(), vars(other).values())))

    @property
    def rows(self) -> int:
        """The number of rows evaluated."""
        return int(self.support.sum())

    @property
    def mse(self) -> float:
        """The mean squared error, rounded to 12 significant digits so that row order cannot break ties."""
        return float(f"{self.squared / max(self.rows, 1):.12g}")

    @property
    def accuracy(self) -> float:
        """The fraction of predictions that round to their label, or 0 if there are no rows."""
        return self.exact / max(self.rows, 1)

    def class_scores(self) -> np.ndarray:
        """Return per-class precision, recall and F1, using 0 where undefined."""
        denominators = np.array(
            [self.predicted, self.support, (self.predicted + self.support) / 2]
        )
        return self.correct / np.maximum(denominators, 1)

    def weighted_scores(self) -> list[float]:
        """Return accuracy and support-weighted precision, recall and F1. Weighted recall equals accuracy."""
        precision, _, f1 = (
            self.class_scores() @ self.support / max(self.rows, 1)
        ).tolist()
        return [self.accuracy, precision, self.accuracy, f1]


@dataclass(frozen=True)
class Fit:
    """Specification of a model to train: its recipe, feature indices and data view.

    An ``only_tested`` model is trained for evaluation only and is never collected from the executors.
    """

    model_name: str
    recipe: Recipe
    columns: tuple[int, ...]
    view: int = 0
    only_tested: bool = False

    def as_test(self) -> "Fit":
        """Return a copy of this fit marked for evaluation on its view's held-out rows."""
        return replace(self, only_tested=True)

    def growth(self, part: range, binning: Binning) -> Generator:
        """Return the generator that selects the splits for one part of the model."""
        return self.recipe.grow(part, self.edges(binning))

    def edges(self, binning: Binning) -> np.ndarray:
        """Return the bin edges of the selected features."""
        return binning.edges[self.view, list(self.columns)]

    def test(self, encoded_block: Block, binning: Binning, trees: Trees) -> Errors:
        """Evaluate trees on a block's held-out rows. Their thresholds must still be bin indices."""
        holdout = binning.binned(encoded_block, self.view, held_out=True).only(
            self.columns
        )
        num_classes = self.recipe.classes
        return Errors.of(
            holdout.labels,
            trees.outputs(holdout.values.T, self.recipe.link, num_classes),
            num_classes,
        )


class IncrementalEvaluator:
    """Incremental ``Fit.test`` that scores ``parts`` as they finish, so their trees can be discarded."""

    def __init__(
        self, fit: Fit, parts: Sequence[range], encoded_block: Block, binning: Binning
    ):
        holdout = binning.binned(encoded_block, fit.view, held_out=True).only(
            fit.columns
        )
        recipe = fit.recipe
        num_trees = recipe.trees * len(parts) if recipe.sequential else recipe.trees
        rows_to_score, self._places = holdout.kinds or (holdout, slice(None))
        self._scores = ScoreAccumulator(
            rows_to_score.values.T, recipe.link, recipe.classes, num_trees
        )
        self._labels = holdout.labels
        self._classes = recipe.classes
        self._due = deque(parts)
        self._early = {}

    def add(self, part: range, trees: Trees) -> Errors | None:
        """Add a finished part. Return the metrics once all parts have arrived, otherwise None."""
        self._early[part] = trees
        while self._due and self._due[0] in self._early:
            self._scores.add(self._early.pop(self._due.popleft()))
        if self._due:
            return None
        return Errors.of(
            self._labels, self._scores.outputs()[self._places], self._classes
        )


class FitResult(NamedTuple):
    """The trained trees (or metrics, for an evaluation-only fit) and the task time spent training."""

    result: Trees | Errors
    seconds: float


def advance_growth(grower: Generator, response: Any) -> tuple | Trees:
    """Send a response to a ``grow`` generator and return its next (updates, request) or the finished trees."""
    try:
        return grower.send(response)
    except StopIteration as stop:
        return stop.value


def compute_response(aggregator, message: tuple) -> Any:
    """Apply a message's updates to the aggregator and return the response to its request."""
    updates, request = message
    for update in updates:
        aggregator.advance(update)
    return aggregator.answer(request)


class BlockTrainer:
    """Trains on a single block, inside the task that holds a small group's rows."""

    def __init__(self, encoded_block: Block, binning: Binning):
        self._block = encoded_block
        self._binning = binning

    def train(self, fits: Sequence[Fit]) -> list[FitResult]:
        """Train each fit and return the results in order."""
        if self._are_population(fits):
            return self._test_population(fits)
        return [
            self.train_parts(fit, fit.recipe.parts(len(self._block))) for fit in fits
        ]

    def _are_population(self, fits: Sequence[Fit]) -> bool:
        if len({(fit.recipe, fit.view) for fit in fits}) != 1 or not all(
            fit.only_tested for fit in fits
        ):
            return False
        recipe = fits[0].recipe
        weights = self._block.copies[fits[0].view]
        return recipe.sequential and BatchedRegressors.suits(
            recipe, weights, [fit.columns for fit in fits]
        )

    def _test_population(self, fits: Sequence[Fit]) -> list[FitResult]:
        start_time = time.perf_counter()
        recipe = fits[0].recipe
        train_set, holdout = (
            self._binning.binned(self._block, fits[0].view, held_out)
            for held_out in (False, True)
        )
        regressors = BatchedRegressors(
            recipe,
            Block.concatenate([train_set, holdout]),
            [fit.columns for fit in fits],
        )
        preds_by_fit = regressors.estimates()[:, len(train_set) :]
        seconds = (time.perf_counter() - start_time) / len(fits)
        return [
            FitResult(Errors.of(holdout.labels, preds, recipe.classes), seconds)
            for preds in preds_by_fit
        ]

    def train_parts(self, fit: Fit, parts: Sequence[range]) -> FitResult:
        """Train only the given parts of a fit."""
        start_time = time.perf_counter()
        trained_parts = []
        train_set = self._binning.binned(self._block, fit.view).only(fit.columns)
        for part in parts:
            grower = fit.growth(part, self._binning)
            aggregator = fit.recipe.tally(train_set, part)
            response = None
            while not isinstance(message := advance_growth(grower, response), Trees):
                response = compute_response(aggregator, message)
            trained_parts.append(message)
        trees = Trees.concatenate(trained_parts)
        seconds = time.perf_counter() - start_time
        return FitResult(
            fit.test(self._block, self._binning, trees) if fit.only_tested else trees,
            seconds,
        )
