"""A cache shared across the tasks of a Python worker. It counts toward the executor's memory usage."""

import gc
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager

import pyarrow as pa

_worker_cache: dict[Hashable, object] = {}
_used_cache_keys: set[Hashable] = set()


def kept[Built](key: Hashable, factory: Callable[[], Built]) -> Built:
    """Return the cached value for ``key``, calling ``factory`` on a cache miss.

    The cache holds one entry, which is evicted when another key is requested or a task does not use it.
    """
    _used_cache_keys.add(key)
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = factory()
    return _worker_cache[key]


@contextmanager
def task_scope() -> Iterator[None]:
    """After a task completes, clear the cache if it was unused and release free Arrow memory to the OS."""
    if not gc.get_freeze_count():
        # Keep the garbage collector from traversing all imported modules after every task.
        gc.freeze()
    _used_cache_keys.clear()
    yield
    if not _used_cache_keys:
        _worker_cache.clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
