"""Tree training in barrier stages, where each task holds a shard of the rows in memory.

Each model being trained is owned by one task in a worker group. Every task computes histograms over its
shard, the histograms are reduced to the owner, and the owner broadcasts the splits. A stage returns only
finished trees or their errors. With a small table, spare cores form additional groups that train other
models. With a large table, training spans several stages to keep tasks short and retries cheap.
"""

import heapq
import itertools
import math
import time
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from meshwatch.learning.binning import Binning
from meshwatch.learning.blocks import Block, splitmix64
from meshwatch.learning.ensemble import Trees
from meshwatch.learning.exchange import StaleAttemptError, Exchange
from meshwatch.learning.fits import (
    Fit,
    FitResult,
    IncrementalEvaluator,
    advance_growth,
    compute_response,
)
from meshwatch.operators import partials
from meshwatch.session import get_barrier_slots
from meshwatch.sources import files
from meshwatch.workspace import cached, scratch_folder

# Rows per task: the minimum that justifies the communication cost, and the size above which tasks are added.
_FEWEST_ROWS, _USUAL_ROWS = 1 << 13, 1 << 20
# Per-worker overhead of tracking a job's nodes and messages, as an approximate equivalent row count.
_OVERHEAD_ROWS = 1 << 16
# A task keeps starting jobs until their per-row training state reaches this memory budget.
_MAX_BYTES_IN_FLIGHT = 160 << 20
# Approximate number of rows each task processes in a stage, summed over all passes.
_ROWS_PER_STAGE = 1 << 32
_MAX_ATTEMPTS = 5
_WORKER_SALT = 1 << 41
_FINISHED_TASKS = "finished tasks"


class _Job(NamedTuple):
    """One part of a fit. ``number`` is the index of the fit."""

    number: int
    fit: Fit
    part: range


class InMemoryTrainer(ExitStack):
    """Trains on ``row_count`` examples that fit in the combined memory of all task slots.

    Use as a context manager. Rows are binned once, reused across stages and cached until exit.
    """

    def __init__(self, rows: DataFrame, row_count: int, binning: Binning):
        super().__init__()
        self._rows = rows
        self._count = row_count
        self._binning = binning
        self._shares_by_members: dict[int, DataFrame] = {}

    def train(self, fits: Sequence[Fit]) -> list[FitResult]:
        """Train the fits and return one result for each."""
        jobs = [
            [_Job(fit_index, fit, part) for part in fit.recipe.parts(self._count)]
            for fit_index, fit in enumerate(fits)
        ]
        stages = _plan_stages(
            jobs, self._count, get_barrier_slots(self._rows.sparkSession)
        )
        results = reduce(partials.add_by_key, map(self._complete_stage, stages))

        def build_result(fit_index: int, fit: Fit) -> FitResult:
            if fit.only_tested:
                return FitResult(
                    results["errors", fit_index], results["seconds", fit_index]
                )
            trees = Trees.concatenate(
                [results.pop(("trees", fit_index, job.part)) for job in jobs[fit_index]]
            )
            return FitResult(trees, results["seconds", fit_index])

        return list(itertools.starmap(build_result, enumerate(fits)))

    def _complete_stage(self, jobs_by_fit: list[list[_Job]]) -> dict:
        """Run a stage and return its results, retrying on the remaining slots if a task is lost."""
        for _ in range(_MAX_ATTEMPTS - 1):
            try:
                return self._run_stage(jobs_by_fit)
            except (Py4JJavaError, StaleAttemptError) as error:
                # Spark does not retry a barrier result stage itself.
                if "barrier task" not in str(error):
                    raise
        return self._run_stage(jobs_by_fit)

    def _shares(self, num_workers: int) -> DataFrame:
        """Return the encoded rows as blocks, hash-partitioned across ``num_workers`` workers."""
        binning = self._binning

        def shard_batches(batches) -> Iterator[tuple[int, Block]]:
            for block in binning.encode_all(map(Block.of, batches)):
                worker_ids = splitmix64(block.ids, _WORKER_SALT) % num_workers
                for worker_id in np.unique(worker_ids).tolist():
                    yield worker_id, block.take(np.flatnonzero(worker_ids == worker_id))

        if num_workers not in self._shares_by_members:
            shards = cached(partials.map_partitions_keyed(self._rows, shard_batches))
            self._shares_by_members[num_workers] = self.enter_context(shards)
        return self._shares_by_members[num_workers]

    def _run_stage(self, jobs_by_fit: list[list[_Job]]) -> dict:
        spark = self._rows.sparkSession
        row_count = self._count
        binning = self._binning
        plan, num_workers = _plan_worker_groups(
            jobs_by_fit, row_count, get_barrier_slots(spark)
        )
        num_tasks = len(plan) * num_workers
        target_task = explode(sequence("address", lit(num_tasks - 1), lit(num_workers)))
        replicated_df = self._shares(num_workers).select(
            "object", target_task.alias("task")
        )
        with scratch_folder(spark, "histograms") as folder:
            exchange_uri = files.to_arrow_uri(spark, folder)

            def run_worker(blocks: Iterator[Block]) -> Iterator[dict]:
                group_id, worker_id = divmod(
                    TaskContext.get().partitionId(), num_workers
                )
                encoded = Block.concatenate(
                    [binning.encode(Block.empty(*binning.edges.shape[:2])), *blocks]
                )
                with suppress(StaleAttemptError):
                    exchange = Exchange(
                        f"{exchange_uri}/team-{group_id}", worker_id, num_workers
                    )
                    yield from _Worker(encoded, binning, exchange, plan[group_id]).work(
                        row_count / num_workers
                    )

            results_df = partials.transform(
                replicated_df.repartitionById(num_tasks, "task"),
                run_worker,
                barrier=True,
            )
            results = reduce(partials.add_by_key, partials.collect(results_df), {})
        if results.get(_FINISHED_TASKS) != num_tasks:
            raise StaleAttemptError("a barrier task was lost")
        return results


def _scheduling_units(jobs_by_fit: list[list[_Job]]) -> list[Sequence[_Job]]:
    """Return the sets of jobs that must share a worker group. Evaluating a model requires all its parts."""
    return [
        unit
        for jobs in jobs_by_fit
        for unit in ([jobs] if jobs[0].fit.only_tested else zip(jobs))
    ]


def _count_passes(jobs: Sequence[_Job]) -> int:
    return sum(job.fit.recipe.passes(job.part) for job in jobs)


def _plan_stages(
    jobs_by_fit: list[list[_Job]], rows: int, slots: int
) -> list[list[list[_Job]]]:
    """Split jobs into stages of similar, bounded cost. Boosted models go first so they can share steps."""
    units = sorted(
        _scheduling_units(jobs_by_fit),
        key=lambda unit: not unit[0].fit.recipe.sequential,
    )
    *pass_offsets, total_passes = itertools.accumulate(
        map(_count_passes, units), initial=0
    )
    num_stages = math.ceil(total_passes * rows / (max(slots, 1) * _ROWS_PER_STAGE))
    stages = defaultdict(list)
    for unit, pass_offset in zip(units, pass_offsets):
        stages[pass_offset * num_stages // total_passes].append(list(unit))
    return list(stages.values())


def _plan_worker_groups(
    jobs_by_fit: list[list[_Job]], rows: int, slots: int
) -> tuple[list[list[_Job]], int]:
    """Return each group's jobs and the number of workers per group (at least two, given two slots).

    Smaller groups reduce communication overhead, but only help while every group has enough work.
    """
    units = sorted(_scheduling_units(jobs_by_fit), key=_count_passes, reverse=True)
    max_groups = max(min(slots // max(math.ceil(rows / _USUAL_ROWS), 2), len(units)), 1)

    def max_task_cost(plan: list[list[_Job]]) -> float:
        return max(map(_count_passes, plan)) * (
            rows / (slots // len(plan)) + _OVERHEAD_ROWS
        )

    plan = min(
        (_assign_to_least_loaded(units, n) for n in range(1, max_groups + 1)),
        key=max_task_cost,
    )
    return plan, min(slots // len(plan), max(math.ceil(rows / _FEWEST_ROWS), 2))


def _assign_to_least_loaded(
    units: list[Sequence[_Job]], num_groups: int
) -> list[list[_Job]]:
    """Greedily assign each scheduling unit to the least-loaded worker group."""
    plan = [[] for _ in range(num_groups)]
    loads = [(0, group_id) for group_id in range(num_groups)]
    for unit in units:
        passes, group_id = loads[0]
        plan[group_id].extend(unit)
        heapq.heapreplace(loads, (passes + _count_passes(unit), group_id))
    return plan


class _Worker:
    """Runs a group's jobs on one shard. All workers in the group start and end each job in the same step."""

    def __init__(
        self, encoded: Block, binning: Binning, exchange: Exchange, jobs: list[_Job]
    ):
        self._encoded = encoded
        self._binning = binning
        self._exchange = exchange
        self._jobs = jobs
        get_binned_view = lru_cache(1)(lambda view: binning.binned(encoded, view))
        self._rows_of = lru_cache(1)(
            lambda fit: get_binned_view(fit.view).only(fit.columns)
        )
        self._tallies = {}
        self._owners = {}
        self._growths = {}
        self._trials = {}
        self._results = defaultdict(float, {_FINISHED_TASKS: 1})
        self._finished = []

    def work(self, rows_per_worker: float) -> Iterator[dict]:
        """Run all jobs and yield this task's partial results. Trees are yielded as soon as they finish."""
        pending = deque(range(len(self._jobs)))
        exchange = self._exchange
        totals = {}
        for step in itertools.count():
            while (
                pending
                and rows_per_worker * self._bytes_per_row() < _MAX_BYTES_IN_FLIGHT
            ):
                self._start(pending.popleft())
            while self._finished:
                yield self._finished.pop()
            if not self._tallies:
                yield dict(self._results)
                return
            remote_owners = set(self._owners.values()) - {exchange.member}
            if updates := self._decide(totals):
                exchange.announce(step, updates)
            responses = {exchange.member: self._answer(updates)}
            responses |= {
                owner: self._answer(exchange.hear(step, owner))
                for owner in remote_owners
            }
            totals = exchange.reply(
                step,
                {owner: response for owner, response in responses.items() if response},
            )

    def _bytes_per_row(self) -> int:
        return sum(
            self._jobs[key].fit.recipe.row_bytes * len(self._jobs[key].part)
            for key in self._tallies
        )

    def _start(self, key: int) -> None:
        _, fit, part = self._jobs[key]
        self._tallies[key] = fit.recipe.tally(self._rows_of(fit), part)
        jobs_per_owner = Counter(self._owners.values())
        self._owners[key] = min(
            range(self._exchange.members),
            key=lambda worker_id: jobs_per_owner[worker_id],
        )
        if self._owners[key] == self._exchange.member:
            self._growths[key] = fit.growth(part, self._binning)

    def _decide(self, totals: dict) -> dict:
        updates = {}
        for key, growth in self._growths.items():
            with self._timed(key):
                updates[key] = advance_growth(growth, totals.pop(key, None))
        return updates

    def _answer(self, updates: dict) -> dict:
        responses = {}
        for key, update in updates.items():
            if isinstance(update, Trees):
                self._finish(key, update)
            else:
                with self._timed(key):
                    responses[key] = compute_response(self._tallies[key], update)
        return responses

    def _finish(self, key: int, trees: Trees) -> None:
        fit_index, fit, part = self._jobs[key]
        del self._tallies[key], self._owners[key]
        is_owner = self._growths.pop(key, None) is not None
        if fit.only_tested:
            if fit_index not in self._trials:
                parts = [job.part for job in self._jobs if job.number == fit_index]
                self._trials[fit_index] = IncrementalEvaluator(
                    fit, parts, self._encoded, self._binning
                )
            if errors := self._trials[fit_index].add(part, trees):
                self._results["errors", fit_index] = errors
                del self._trials[fit_index]
        elif is_owner:
            self._finished.append({("trees", fit_index, part): trees})

    @contextmanager
    def _timed(self, key: int) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        self._results["seconds", self._jobs[key].number] += (
            time.perf_counter() - start_time
        )
