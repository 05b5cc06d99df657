"""Checkpointing and scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from firstuse.sources.files import _locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"
STEPS_PER_CHECKPOINT = 20


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's directory under the shared ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="firstuse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new :func:`scratch_folder` and delete it on exit."""
    path = scratch_folder(spark, prefix)
    try:
        yield path
    finally:
        file_system, hadoop_path = _locate(spark, path)
        file_system.delete(hadoop_path, True)


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage and avoid recomputation on reuse."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


class IterativeCache:
    """A cached RDD (``rows``) replaced at each step; an action must materialise it between steps."""

    def __init__(self, spark: SparkSession, start: RDD) -> None:
        self._spark, self._steps = spark, 0
        self._cached, self._checkpointed = [], []
        self._keep(start.map(lambda row: row))

    def advance(self, partition_fn: Callable) -> None:
        """Apply ``partition_fn`` to each partition, checkpointing periodically to truncate lineage."""
        self.release(keep=1)
        self._keep(self.rows.mapPartitions(partition_fn))
        self._steps += 1
        if self._steps % STEPS_PER_CHECKPOINT == 0:
            self.rows.checkpoint()
            self._checkpointed.append(self.rows)

    def release(self, keep: int = 0) -> None:
        """Unpersist this instance's RDDs and delete its checkpoints, except the latest ``keep`` of each."""
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_dir := self._checkpointed.pop(0).getCheckpointFile():
                file_system, hadoop_path = _locate(self._spark, checkpoint_dir)
                file_system.delete(hadoop_path, True)

    def _keep(self, rows: RDD) -> None:
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(rows)


@contextmanager
def iterated(spark: SparkSession, start: RDD) -> Iterator[IterativeCache]:
    """Yield an :class:`IterativeCache` and release it on exit."""
    checkpoint_root(spark)
    cache = IterativeCache(spark, start)
    try:
        yield cache
    finally:
        cache.release()
