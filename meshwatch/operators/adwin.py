"""ADWIN drift detection (Bifet and Gavalda, 2007) using mergeable summaries.

A window covers the values since the last alarm. Every ``CLOCK`` values, each cut into an older
and a newer subwindow is tested for a difference in means.

The raw values are not stored. The threshold on a cut's prefix sum is concave in the cut's position,
so only vertices of the prefix sums' convex hull can be first to exceed it, and a stationary series
has about log n of those (Romano et al., 2023). A summary is therefore small and exact, and the
summaries of consecutive segments can be merged.
"""

from dataclasses import dataclass

import numpy as np

# Standard ADWIN parameters: confidence, number of values between tests, and minimum subwindow size.
DELTA = 0.002
CLOCK = 32
MIN_SUBWINDOW_SIZE = 5

# All cuts are tested rather than O(log n) of them, so the standard bound would raise false alarms
# on a long stationary series. The means must differ by this multiple of the bound.
MARGIN = 1.5

# Cuts within this distance of either end are never pruned, because the bound is not concave there.
_EDGE = 32
_STRIDE = 16 * CLOCK


@dataclass(frozen=True)
class Window:
    """A summary of ``size`` consecutive rows, with one column per feature.

    ``squares`` is the sum of squared deviations from ``mean``. For each retained cut, ``cuts`` holds
    the number of older rows and ``excess`` the sum of their deviations.
    """

    size: int
    mean: np.ndarray
    squares: np.ndarray
    cuts: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Window":
        """Build a window from a non-empty array of rows, retaining every cut."""
        shifted = values - values[0]
        offset = shifted.mean(axis=0)
        deviations = shifted - offset
        cuts = np.arange(1, len(values) + 1)
        sum_squares = np.square(deviations).sum(axis=0)
        return cls(
            len(values),
            values[0] + offset,
            sum_squares,
            cuts,
            deviations.cumsum(axis=0),
        )

    @classmethod
    def from_json(cls, serialized: list) -> "Window":
        """Deserialize a window from the output of ``to_json``."""
        return cls(serialized[0], *map(np.array, serialized[1:]))

    def to_json(self) -> list:
        """Serialize the window to a JSON-compatible list."""
        return [np.asarray(value).tolist() for value in vars(self).values()]

    def after(self, older: "Window | None") -> "Window":
        """Merge this window with the ``older`` window that immediately precedes it."""
        if older is None:
            return self
        size = older.size + self.size
        mean_diff = self.mean - older.mean
        mean_shift = mean_diff * self.size / size
        older_excess = older.excess - older.cuts[:, None] * mean_shift
        newer_excess = (
            self.excess
            + self.cuts[:, None] * (mean_diff - mean_shift)
            - older.size * mean_shift
        )
        return Window(
            size,
            older.mean + mean_shift,
            older.squares + self.squares + mean_diff * mean_shift * older.size,
            np.concatenate([older.cuts, self.cuts + older.size]),
            np.concatenate([older_excess, newer_excess]),
        )

    def pruned(self) -> "Window":
        """Return a copy without the cuts that can never be the first to raise an alarm."""
        keep_mask = (self.cuts <= _EDGE) | (self.cuts >= self.size - _EDGE)
        interior = np.flatnonzero(~keep_mask)
        for prefix_sums in (*self.excess[interior].T, *-self.excess[interior].T):
            keep_mask[interior[_upper_hull(self.cuts[interior], prefix_sums)]] = True
        return Window(
            self.size,
            self.mean,
            self.squares,
            self.cuts[keep_mask],
            self.excess[keep_mask],
        )


def _upper_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    indices = np.arange(len(x))
    while len(indices) > 2:
        slopes = (y[1:] - y[:-1]) / (x[1:] - x[:-1])
        is_vertex = np.ones(len(indices), bool)
        is_vertex[1:-1] = slopes[:-1] > slopes[1:]
        if is_vertex.all():
            break
        indices = indices[is_vertex]
        x = x[is_vertex]
        y = y[is_vertex]
    return indices


def scan(
    window: Window | None, values: np.ndarray
) -> tuple[list[tuple], Window | None]:
    """Append rows to a window and test for drift. An alarm on any feature resets the window.

    Returns the alarms as (row index, window size, window means), and the final window.
    """
    alarms, start = [], 0
    while start < len(values):
        batch = values[start : start + _STRIDE]
        window = Window.of(batch).after(window)
        size = _size_at_first_alarm(window, batch)
        if size is None:
            window = window.pruned()
            start = start + len(batch)
        else:
            start += len(batch) - (window.size - size)
            alarms.append(
                (
                    start - 1,
                    size,
                    window.mean + window.excess[size - window.size - 1] / size,
                )
            )
            window = None
    return alarms, window


def _size_at_first_alarm(window: Window, batch: np.ndarray) -> int | None:
    """Run the tests scheduled within the latest ``batch`` and return the window size at the first alarm, if any."""
    test_indices = np.flatnonzero(window.cuts[-len(batch) :] % CLOCK == 0)
    sizes = window.cuts[test_indices - len(batch), None].astype(float)
    mean_shift = window.excess[test_indices - len(batch)] / sizes
    cum_squares = np.square(batch - window.mean).cumsum(axis=0)
    variance = np.maximum(
        (window.squares - cum_squares[-1] + cum_squares[test_indices]) / sizes
        - mean_shift**2,
        0,
    )

    num_older = window.cuts.astype(float)
    num_newer = sizes - window.cuts
    is_valid_cut = (num_older >= MIN_SUBWINDOW_SIZE) & (num_newer >= MIN_SUBWINDOW_SIZE)
    num_older = np.maximum(num_older, MIN_SUBWINDOW_SIZE)
    num_newer = np.maximum(num_newer, MIN_SUBWINDOW_SIZE)
    reciprocal_sum = 1 / num_older + 1 / num_newer
    size_offset = MIN_SUBWINDOW_SIZE - 1
    # For interior cuts, replace ADWIN's term with a slightly larger concave approximation.
    bound_term = np.where(
        np.minimum(num_older, num_newer) >= _EDGE,
        reciprocal_sum * (_EDGE / (_EDGE - size_offset)),
        1 / (num_older - size_offset) + 1 / (num_newer - size_offset),
    ) * np.log(2 * np.log(sizes) / DELTA)
    stddev_factor = MARGIN * np.sqrt(2 * bound_term) / reciprocal_sum
    base_threshold = np.where(
        is_valid_cut, MARGIN * 2 / 3 * bound_term / reciprocal_sum, np.inf
    )

    has_alarm = np.zeros(len(test_indices), bool)
    for feature, excess in enumerate(window.excess.T):
        threshold = stddev_factor * np.sqrt(variance[:, feature, None]) + base_threshold
        has_alarm |= (
            np.abs(excess - window.cuts * mean_shift[:, feature, None]) > threshold
        ).any(axis=1)
    return int(sizes[has_alarm.argmax(), 0]) if has_alarm.any() else None
