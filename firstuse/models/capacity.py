"""Limit concurrent tree fits to what the executors can cache in memory.

Each fit caches its own binned copy of the data and scans it once per tree level. If these copies
exceed the available memory, they are evicted to disk and must be deserialised at every level.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from statistics import median_low

from pyspark.sql import SparkSession

from firstuse.session import concurrent_jobs

# The remaining memory is left for sorts and aggregations that run concurrently with the fits.
CACHE_SHARE = 0.7

_BYTES_PER_FEATURE = 4
# JVM object size of the label, the weight, and the last few iterations' predictions and errors.
_BYTES_PER_ROW = 250

_active_reservations: list[int] = []
_capacity_changed = threading.Condition()


def cached_bytes(rows: int, features: int) -> int:
    """Estimate the bytes cached by a fit with the given row and feature counts."""
    return rows * (_BYTES_PER_ROW + _BYTES_PER_FEATURE * features)


def cache_capacity(spark: SparkSession) -> float:
    """Return the cache budget for fits across the current executors, in bytes.

    Spark's executor list includes the driver, which only caches data if it is the sole entry.
    """
    status_iter = spark._jsc.sc().getExecutorMemoryStatus().valuesIterator()
    memory_sizes = []
    while status_iter.hasNext():
        memory_sizes.append(status_iter.next()._1())
    return CACHE_SHARE * median_low(memory_sizes) * max(1, len(memory_sizes) - 1)


@contextmanager
def room_to_fit(spark: SparkSession, size: int) -> Iterator[None]:
    """Block until a fit can reserve ``size`` bytes of cache. An oversized fit runs alone."""
    max_jobs = concurrent_jobs(spark)
    capacity = cache_capacity(spark)

    def has_capacity() -> bool:
        return not _active_reservations or (
            len(_active_reservations) < max_jobs
            and sum(_active_reservations) + size <= capacity
        )

    with _capacity_changed:
        _capacity_changed.wait_for(has_capacity)
        _active_reservations.append(size)
    try:
        yield
    finally:
        with _capacity_changed:
            _active_reservations.remove(size)
            _capacity_changed.notify_all()
