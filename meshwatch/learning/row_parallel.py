"""Tree training for data that exceeds cluster memory, or when barrier stages are unavailable.

Each pass is one Spark job over the cached blocks. It serves the pending requests of many models at
once, so folds and search candidates share passes. Broadcast and collect sizes are bounded by the
recipes and the budgets below, regardless of the data size.
"""

import itertools
import time
from collections.abc import Callable, Generator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cache, lru_cache, partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from meshwatch.learning.binning import Binning
from meshwatch.learning.blocks import Block
from meshwatch.learning.ensemble import Trees
from meshwatch.learning.fits import Errors, Fit, FitResult
from meshwatch.operators import partials
from meshwatch.workspace import cached, scratch_folder

_MAX_RESPONSE_VALUES = 1 << 22
_MAX_EVALUATION_NODES = 1 << 22
_PASSES_PER_SNAPSHOT = 24


class _Request(NamedTuple):
    """A histogram request, with the tree updates made since the last snapshot."""

    fit: Fit
    part: range
    news: list
    question: Any

    def caught_up(self, rows: Block, margins: np.ndarray | None):
        aggregator = self.fit.recipe.tally(rows, self.part)
        if margins is not None:
            aggregator.margins[:] = margins
        for update in self.news:
            aggregator.advance(update)
        return aggregator

    def answer(self, rows: Block, margins: np.ndarray | None) -> np.ndarray:
        row_indices = self.fit.recipe.rows_asked(rows, self.question)
        if row_indices is not None:
            rows = rows.take(row_indices)
            margins = None if margins is None else margins.take(row_indices)
        return self.caught_up(rows, margins).answer(self.question)

    def margins(self, rows: Block, margins: np.ndarray | None) -> np.ndarray:
        return self.caught_up(rows, margins).margins


class _Snapshot(NamedTuple):
    """A block with each boosted model's saved margins for its training rows."""

    block: Block
    margins: dict[int, np.ndarray]

    @classmethod
    def of(cls, item: "Block | _Snapshot") -> "_Snapshot":
        return cls(item, {}) if isinstance(item, Block) else item

    def serve(
        self, requests: dict[int, _Request], binning: Binning, compute: Callable
    ) -> dict[int, np.ndarray]:
        get_binned_view = cache(partial(binning.binned, self.block))
        get_rows = lru_cache(1)(lambda fit: get_binned_view(fit.view).only(fit.columns))
        return {
            key: compute(request, get_rows(request.fit), self.margins.get(key))
            for key, request in requests.items()
        }


@dataclass
class _GrowthState:
    """Training state for one part of a fit."""

    fit: Fit
    part: range
    steps: Generator
    news: list = field(default_factory=list)
    question: Any = None
    trees: Trees | None = None
    seconds: float = 0.0

    def receive(self, response: np.ndarray | None) -> None:
        try:
            updates, self.question = self.steps.send(response)
            self.news = self.news + updates
        except StopIteration as stop:
            self.trees, self.news = stop.value, []

    def request(self) -> _Request:
        return _Request(self.fit, self.part, self.news, self.question)

    def answer_size(self) -> int:
        return self.fit.recipe.answer_size(self.question, len(self.fit.columns))


class RowParallelTrainer:
    """Trains on cached blocks distributed across ``num_partitions`` partitions."""

    def __init__(
        self, blocks_df: DataFrame, rows: int, num_partitions: int, binning: Binning
    ):
        self._blocks = blocks_df
        self._rows = rows
        self._partitions = num_partitions
        self._binning = binning
        self._context = blocks_df.sparkSession.sparkContext

    def train(self, fits: Sequence[Fit]) -> list[FitResult]:
        """Train the fits and return each result with its share of the time spent on passes."""
        states_by_fit = [
            [
                _GrowthState(fit, part, fit.growth(part, self._binning))
                for part in fit.recipe.parts(self._rows)
            ]
            for fit in fits
        ]
        self._grow_all(dict(enumerate(itertools.chain(*states_by_fit))))
        results = [
            Trees.concatenate([part.trees for part in parts]) for parts in states_by_fit
        ]
        batch_size = max(
            _MAX_EVALUATION_NODES // max(len(trees.left) for trees in results), 1
        )
        for indices in itertools.batched(
            (i for i, fit in enumerate(fits) if fit.only_tested), batch_size
        ):
            for fit_index, errors in zip(
                indices, self._errors([(fits[i], results[i]) for i in indices])
            ):
                results[fit_index] = errors
        return [
            FitResult(result, sum(part.seconds for part in parts))
            for result, parts in zip(results, states_by_fit)
        ]

    def _errors(self, batch: Sequence[tuple[Fit, Trees]]) -> list[Errors]:
        models = self._context.broadcast(batch)
        binning = self._binning

        def evaluate_block(block: Block) -> dict[int, Errors]:
            return {
                key: fit.test(block, binning, trees)
                for key, (fit, trees) in enumerate(models.value)
            }

        errors = self._add_up(self._blocks, evaluate_block)
        models.destroy()
        return [errors[key] for key in range(len(batch))]

    def _grow_all(self, active: dict[int, _GrowthState]) -> None:
        for state in active.values():
            state.receive(None)
        blocks_df = self._blocks
        with ExitStack() as snapshot_stack:
            for pass_no in itertools.count(1):
                self._answer(blocks_df, _select_within_budget(active))
                active = {
                    key: state for key, state in active.items() if state.trees is None
                }
                if not active:
                    return
                boosted = {
                    key: state
                    for key, state in active.items()
                    if state.fit.recipe.sequential
                }
                if boosted and pass_no % _PASSES_PER_SNAPSHOT == 0:
                    # The previous snapshot is released once the next one has been written.
                    with snapshot_stack.pop_all():
                        blocks_df = self._snapshot(blocks_df, boosted, snapshot_stack)

    def _answer(self, blocks_df: DataFrame, selected: dict[int, _GrowthState]) -> None:
        """Run one pass and send each selected state its histograms."""
        start_time = time.perf_counter()
        binning = self._binning
        requests = self._context.broadcast(
            {key: state.request() for key, state in selected.items()}
        )
        responses = self._add_up(
            blocks_df,
            lambda item: _Snapshot.of(item).serve(
                requests.value, binning, _Request.answer
            ),
        )
        requests.destroy()
        seconds_per_request = (time.perf_counter() - start_time) / len(selected)
        for key, state in selected.items():
            state.receive(responses[key])
            state.seconds += seconds_per_request

    def _snapshot(
        self, blocks_df: DataFrame, boosted: dict[int, _GrowthState], kept: ExitStack
    ) -> DataFrame:
        """Checkpoint the blocks with their current margins, so later passes replay only newer trees."""
        spark = blocks_df.sparkSession
        binning = self._binning
        requests = {key: state.request() for key, state in boosted.items()}

        def update_margins(item: Block | _Snapshot) -> _Snapshot:
            previous = _Snapshot.of(item)
            return previous._replace(
                margins=previous.serve(requests, binning, _Request.margins)
            )

        folder = kept.enter_context(scratch_folder(spark, "margins"))
        partials.write(
            partials.transform(blocks_df, lambda items: map(update_margins, items)),
            folder,
        )
        for state in boosted.values():
            state.news = []
        return kept.enter_context(
            cached(partials.read(spark, folder).coalesce(self._partitions))
        )

    def _add_up(self, items_df: DataFrame, compute: Callable[[Any], dict]) -> dict:
        """Apply ``compute`` to every item and sum the results by key."""
        sums_df = partials.transform(
            items_df,
            lambda items: partials.fold(map(compute, items), partials.add_by_key),
        )
        return partials.merge(sums_df, self._partitions, partials.add_by_key)


def _select_within_budget(active: dict[int, _GrowthState]) -> dict[int, _GrowthState]:
    """Select the states whose responses fit in one pass. Boosting needs the most passes, so it goes first."""
    selected, total_size = {}, 0
    for key in sorted(active, key=lambda key: not active[key].fit.recipe.sequential):
        total_size += active[key].answer_size()
        if selected and total_size > _MAX_RESPONSE_VALUES:
            break
        selected[key] = active[key]
    return selected
