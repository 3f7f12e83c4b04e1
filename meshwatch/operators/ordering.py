"""Row numbers, running totals and exact rank thresholds, without sorting any key in a single task.

Rows are split by their ordering column into ranges of similar size. Window functions run within
each range, and a small table of per-range totals supplies the offset from the preceding ranges.
A skewed key is distributed across the ranges like any other.
"""

import bisect
import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)

from meshwatch.session import RANGE_ROWS, get_shuffle_partitions, get_size_limit
from meshwatch.workspace import cached, materialize

RANGE = "range_no"
CARRIED_RANGE = -1

_MAX_RANGES = 1 << 15
_RANGE_GROWTH = 20
_HISTOGRAM_BITS = 10


@dataclass(frozen=True)
class Ordered:
    """Rows ordered by the unique column ``order`` and split into ``ranges`` ranges by column ``RANGE``."""

    rows: DataFrame
    order: str
    ranges: int

    @classmethod
    def by_id(
        cls, df: DataFrame, order_col: str, soft_max_ranges: int | None = None
    ) -> "Ordered":
        """Split into ranges at the quantiles of an id column. ``df`` is read twice, so it should be cached.

        Once there are ``soft_max_ranges`` ranges, by default a few per shuffle partition, they grow
        in size before they grow in number.
        """
        spark = df.sparkSession
        num_small = math.ceil(df.count() / get_size_limit(spark, RANGE_ROWS))
        num_large = math.ceil(num_small / _RANGE_GROWTH)
        num_ranges = min(
            num_small,
            max(soft_max_ranges or 4 * get_shuffle_partitions(spark), num_large),
            _MAX_RANGES,
        )
        if num_ranges <= 1:
            return cls(df.withColumn(RANGE, lit(0)), order_col, 1)
        probabilities = [step / num_ranges for step in range(1, num_ranges)]
        boundaries = sorted(
            set(df.approxQuantile(order_col, probabilities, 0.1 / num_ranges))
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries, math.inf],
            inputCol=order_col,
            outputCol=RANGE,
        )
        range_no = col(RANGE).cast("int").alias(RANGE, metadata={})
        return cls(
            bucketizer.transform(df).select(*df.columns, range_no),
            order_col,
            len(boundaries) + 1,
        )

    @classmethod
    def by_hash(cls, df: DataFrame, order_col: str) -> "Ordered":
        """Split into ranges by the uniformly distributed leading bits of a 64-bit hash column."""
        bits = (
            min(4 * get_shuffle_partitions(df.sparkSession), _MAX_RANGES) - 1
        ).bit_length()
        return cls(
            df.withColumn(RANGE, shiftright(order_col, 64 - bits)), order_col, 1 << bits
        )

    @classmethod
    def as_stored(cls, scan_df: DataFrame) -> "Ordered":
        """Order the rows of a file scan by file and line, with one range per input split."""
        split_id = format_string(
            "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
        )
        indexed_df = scan_df.select(
            "*", split_id.alias(RANGE), monotonically_increasing_id().alias("_line")
        )
        return cls(materialize(indexed_df), "_line", scan_df.rdd.getNumPartitions())

    def after(self, state_df: DataFrame) -> "Ordered":
        """Prepend a range holding the aggregated state of earlier micro-batches, one row per key."""
        first_range_df = state_df.withColumn(RANGE, lit(CARRIED_RANGE))
        return replace(
            self, rows=self.rows.unionByName(first_range_df, allowMissingColumns=True)
        )

    def running_sums(self, keys: Sequence[str], **values: Column) -> DataFrame:
        """Add each value's inclusive running sum per key, and the key's total as ``<name>_total``."""
        key_window = Window.partitionBy(*keys)
        if self.ranges == 1:
            sums = {
                name: F.sum(value).over(self._so_far(keys))
                for name, value in values.items()
            }
            totals = {
                f"{name}_total": F.sum(value).over(key_window)
                for name, value in values.items()
            }
            return self.rows.withColumns(sums | totals)
        range_sums_df = self.rows.groupBy(*keys, RANGE).agg(
            *(F.sum(v).alias(n) for n, v in values.items())
        )
        offsets_df = range_sums_df.select(
            *keys,
            RANGE,
            *(
                coalesce(
                    F.sum(name).over(_preceding_ranges_window(keys)), lit(0)
                ).alias(name)
                for name in values
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_total") for name in values),
        )
        range_window = self._so_far([*keys, RANGE])
        sums = {
            name: col(name) + F.sum(value).over(range_window)
            for name, value in values.items()
        }
        return self.rows.join(offsets_df, [*keys, RANGE]).withColumns(sums)

    def running_max(
        self, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Add the running maximum of ``value_col`` per key, including the current row."""
        if self.ranges == 1:
            return self.rows.withColumn(
                output_col, F.max(value_col).over(self._so_far(keys))
            )
        range_max_df = self.rows.groupBy(*keys, RANGE).agg(
            F.max(value_col).alias(output_col)
        )
        preceding_max_df = range_max_df.withColumn(
            output_col, F.max(output_col).over(_preceding_ranges_window(keys))
        )
        cumulative_max = greatest(
            output_col, F.max(value_col).over(self._so_far([*keys, RANGE]))
        )
        return self.rows.join(preceding_max_df, [*keys, RANGE]).withColumn(
            output_col, cumulative_max
        )

    def _so_far(self, partition_cols: Sequence[str]) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(RANGE, self.order)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_ranges_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def build_first_k_predicates(
    df: DataFrame, sort_key: Column, get_sizes: Callable[[int], Sequence[int]]
) -> tuple[int, list[Column]]:
    """Return the row count n and, for each k in ``get_sizes(n)``, a predicate matching the first k rows.

    ``sort_key`` must be a unique bigint. The k-th value is found by refining a histogram about
    1000x per pass, so no input rows are shuffled and the predicates are simple comparisons.
    """
    with cached(df.select(sort_key.alias("value"))) as values_df:
        bins = _collect_histogram(values_df, shiftright("value", 64 - _HISTOGRAM_BITS))
        count = sum(hist_bin.rows for hist_bin in bins)
        ranks = [min(size, count) for size in get_sizes(count)]
        while True:
            thresholds = {rank: _locate_rank(bins, rank) for rank in ranks if rank}
            unresolved_bins = {
                result
                for result in thresholds.values()
                if isinstance(result, _HistogramBin)
            }
            if not unresolved_bins:
                return count, [
                    sort_key <= thresholds[rank] if rank else lit(False)
                    for rank in ranks
                ]
            bin_key = coalesce(*(hist_bin.finer_cell() for hist_bin in unresolved_bins))
            bins = sorted(
                [
                    *set(bins) - unresolved_bins,
                    *_collect_histogram(values_df.where(bin_key.isNotNull()), bin_key),
                ]
            )


class _HistogramBin(NamedTuple):
    """A histogram bin with its minimum value, maximum value and row count."""

    low: int
    high: int
    rows: int

    def finer_cell(self) -> Column:
        value = col("value")
        shift = max((self.high - self.low).bit_length() - _HISTOGRAM_BITS, 0)
        start = shiftleft(shiftright(value - self.low, shift), shift) + self.low
        return when(value.between(self.low, self.high), start)


def _collect_histogram(values_df: DataFrame, bin_key: Column) -> list[_HistogramBin]:
    bins_df = values_df.groupBy(bin_key).agg(
        F.min("value"), F.max("value"), F.count("value")
    )
    return sorted(_HistogramBin(*row[1:]) for row in bins_df.collect())


def _locate_rank(bins: list[_HistogramBin], rank: int) -> int | _HistogramBin:
    """Return the value at ``rank`` if the histogram determines it, otherwise the bin to refine."""
    cumulative_counts = list(itertools.accumulate(hist_bin.rows for hist_bin in bins))
    index = bisect.bisect_left(cumulative_counts, rank)
    hist_bin = bins[index]
    offset_from_end = cumulative_counts[index] - rank
    if offset_from_end == hist_bin.rows - 1 or hist_bin.low == hist_bin.high:
        return hist_bin.low
    if offset_from_end == 0 or hist_bin.rows == hist_bin.high - hist_bin.low + 1:
        return hist_bin.high - offset_from_end
    return hist_bin


def assign_bucket(predicates: Sequence[Column]) -> Column:
    """Return the 1-based index of the first predicate that a row matches, or null if none match."""
    return coalesce(
        *(when(predicate, bucket) for bucket, predicate in enumerate(predicates, 1))
    )


def assign_equal_buckets(df: DataFrame, sort_key: Column, num_buckets: int) -> Column:
    """Assign rows to equal-sized buckets in sort order, like ``ntile``; the first buckets take the remainder."""

    def get_end_ranks(count: int) -> list[int]:
        size, remainder = divmod(count, num_buckets)
        return [
            bucket * size + min(bucket, remainder)
            for bucket in range(1, num_buckets + 1)
        ]

    return assign_bucket(build_first_k_predicates(df, sort_key, get_end_ranks)[1])
