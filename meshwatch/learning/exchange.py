"""Broadcast and reduce small messages between the tasks of a barrier stage via a shared directory.

Spark's ``allGather`` takes a second per call and routes every message to every task through a single
process. Training a boosted model takes around a thousand exchanges and only needs the sums.
"""

import pickle
import time
from typing import Any

from pyarrow.fs import FileSystem, FileType

from meshwatch.operators.partials import add_by_key

_FAN_IN = 16
_SHORTEST_PAUSE, _LONGEST_PAUSE = 2e-5, 0.05
_TIMEOUT_SECONDS = 3_600
_ABANDONED_MARKER = "abandoned"


class StaleAttemptError(Exception):
    """The directory contains messages from a previous stage attempt, so the job must be restarted."""


class Exchange:
    """File-based communicator for task ``rank`` of ``num_tasks``. Each task group needs a dedicated directory."""

    def __init__(self, folder: str, rank: int, num_tasks: int):
        self._system, self._folder = FileSystem.from_uri(folder)
        self.member, self.members = rank, num_tasks
        self._system.create_dir(self._folder)
        if self._exists(f"joined-{rank}"):
            self._write(_ABANDONED_MARKER, None)
            raise StaleAttemptError
        self._write(f"joined-{rank}", None)

    def announce(self, step: int, message: Any) -> None:
        """Broadcast a message to all other tasks."""
        self._write(f"{step}-from-{self.member}", message)

    def hear(self, step: int, sender: int) -> Any:
        """Block until the broadcast from ``sender`` is available and return it."""
        return self._read(f"{step}-from-{sender}")

    def reply(self, step: int, responses: dict[int, dict]) -> dict:
        """Sum all tasks' responses to each broadcaster by key, and return the total addressed to this task.

        Each sum is a tree reduction rooted at its receiver. To avoid deadlock, a task first processes
        the reductions in which it is farthest from the root.
        """
        for receiver in sorted(
            responses, key=lambda receiver: -((self.member - receiver) % self.members)
        ):
            relative_rank = (self.member - receiver) % self.members
            total = responses[receiver]
            for child in range(relative_rank * _FAN_IN + 1, self.members)[:_FAN_IN]:
                total = add_by_key(total, self._read(f"{step}-to-{receiver}-{child}"))
                self._discard(f"{step}-to-{receiver}-{child}")
            if not relative_rank:
                self._discard(f"{step}-from-{receiver}")
                return total
            self._write(f"{step}-to-{receiver}-{relative_rank}", total)
        return {}

    def _exists(self, filename: str) -> bool:
        return (
            self._system.get_file_info(f"{self._folder}/{filename}").type
            != FileType.NotFound
        )

    def _write(self, filename: str, message: Any) -> None:
        temp_path = f"{self._folder}/pending-{self.member}"
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(pickle.dumps(message, pickle.HIGHEST_PROTOCOL))
        self._system.move(temp_path, f"{self._folder}/{filename}")

    def _read(self, filename: str) -> Any:
        start_time = time.monotonic()
        while not self._exists(filename):
            elapsed = time.monotonic() - start_time
            if (
                elapsed > _TIMEOUT_SECONDS
                or elapsed > _LONGEST_PAUSE
                and self._exists(_ABANDONED_MARKER)
            ):
                raise StaleAttemptError
            time.sleep(min(_SHORTEST_PAUSE + elapsed / 16, _LONGEST_PAUSE))
        with self._system.open_input_file(f"{self._folder}/{filename}") as stream:
            return pickle.loads(stream.read_buffer())

    def _discard(self, filename: str) -> None:
        self._system.delete_file(f"{self._folder}/{filename}")
