"""A keyed Parquet table updated through numbered incremental loads."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firstuse.functions.literals import typed_literal
from firstuse.operators.dedup import first_per_key
from firstuse.operators.ordering import count_below
from firstuse.sources.files import is_complete, read_document, write_document

NO_LOAD = -1


@dataclass(frozen=True)
class Manifest:
    """Table snapshot after a load: active part directories, oldest first, with their load counts."""

    load: int = NO_LOAD
    previous: int = NO_LOAD
    parts: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table: each load writes upserts to its own subdirectory; the latest row wins.

    A manifest lists the active directories. Whenever ``fan_in`` of them have the same load count,
    they are compacted into files sorted by key. The directory count therefore grows logarithmically
    with the number of loads, and lookups can skip files by key range.

    A load is committed once it appears in the manifest, and data files are immutable, so an
    interrupted job is safe to retry. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...]
    fan_in: int = 4
    rows_per_file: int = 1_000_000

    def last_load(self) -> int:
        """Return the latest committed load number, or ``NO_LOAD`` if there is none."""
        return self._manifest().load

    def is_pending(self, load: int) -> bool:
        """Return whether the load is yet to be committed. Raise for an older load that was skipped."""
        if load > self.last_load():
            return True
        if not is_complete(self.spark, f"{self.folder}/load-{load}"):
            raise ValueError(f"load {load} is older than the loads in {self.folder}")
        return False

    def write(self, load: int, rows: DataFrame) -> None:
        """Upsert rows under a load number above all committed ones. Replaying a load is a no-op."""
        if not self.is_pending(load):
            return
        prev_manifest = self._manifest()
        self._save(f"load-{load}", rows.withColumn("load", F.lit(load).cast("long")))
        parts = [*prev_manifest.parts.items(), (f"load-{load}", 1)]
        n_loads, n_to_merge, tier_size = sum(count for _, count in parts), 1, 1
        while n_loads % (tier_size * self.fan_in) == 0:
            n_to_merge, tier_size = (
                n_to_merge + self.fan_in - 1,
                tier_size * self.fan_in,
            )
        if n_to_merge > 1:
            self._merge([name for name, _ in parts[-n_to_merge:]], f"merged-{load}")
            parts[-n_to_merge:] = [
                (f"merged-{load}", sum(count for _, count in parts[-n_to_merge:]))
            ]
        manifest = asdict(Manifest(load, prev_manifest.load, dict(parts)))
        write_document(
            self.spark, f"{self.folder}/load-{load}/_manifest.json", manifest
        )
        # Alternate between two files so an interrupted write leaves the previous manifest intact.
        write_document(
            self.spark, f"{self.folder}/manifest-{n_loads % 2}.json", manifest
        )

    def written_after(self, load: int) -> DataFrame:
        """Return all rows written by loads after ``load``."""
        later_manifests = takewhile(
            lambda manifest: manifest.load > load, self._history()
        )
        return self._scan(
            [f"load-{manifest.load}" for manifest in later_manifests]
        ).drop("load")

    def versions_near(self, keys_df: DataFrame) -> DataFrame:
        """Read row versions with their ``load`` number from files that may contain a ``keys_df`` key.

        ``keys_df`` must have the first key column, which must be numeric or string. The result can
        include other keys and superseded rows: filter it with a join, then call :meth:`newest`.
        """
        parts = self._manifest().parts
        key_ranges = {
            f"{part}/{file}": bounds
            for part, n_loads in parts.items()
            if n_loads > 1
            for file, bounds in read_document(
                self.spark, self._ranges_path(part)
            ).items()
        }
        uncompacted_parts = [part for part, n_loads in parts.items() if n_loads == 1]
        return self._scan(self._overlapping(key_ranges, keys_df) + uncompacted_parts)

    def newest(self, versions: DataFrame) -> DataFrame:
        """Deduplicate to the latest version per key. Filter by key first to save on shuffling."""
        return first_per_key(versions, self.keys, [F.desc("load")]).drop("load")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding load ``before``."""
        manifests = (
            manifest
            for manifest in self._history()
            if before is None or manifest.load < before
        )
        parts = list(next(manifests, Manifest()).parts)
        versions = self._scan(parts)
        return self.newest(versions) if len(parts) > 1 else versions.drop("load")

    def _manifest(self) -> Manifest:
        candidates = [Manifest()]
        for slot in (0, 1):
            with suppress(FileNotFoundError, json.JSONDecodeError):
                document = read_document(
                    self.spark, f"{self.folder}/manifest-{slot}.json"
                )
                candidates.append(Manifest(**document))
        return max(candidates, key=lambda manifest: manifest.load)

    def _history(self) -> Iterator[Manifest]:
        """Lazily yield the manifest of each load, newest first."""
        manifest = self._manifest()
        yield manifest
        while manifest.previous != NO_LOAD:
            path = f"{self.folder}/load-{manifest.previous}/_manifest.json"
            manifest = Manifest(**read_document(self.spark, path))
            yield manifest

    def _merge(self, parts: list[str], target: str) -> None:
        """Compact parts to their latest rows, sorted by key, and record each file's min/max key."""
        latest_df = first_per_key(self._scan(parts), self.keys, [F.desc("load")])
        self._save(target, latest_df.orderBy(*self.keys))
        key = self.keys[0]
        file_keys = self._scan([target]).select("_metadata.file_name", key).dropna()
        key_ranges = dict(
            file_keys.groupBy("file_name")
            .agg(F.array(F.min(key), F.max(key)))
            .collect()
        )
        write_document(self.spark, self._ranges_path(target), key_ranges)

    def _overlapping(
        self, key_ranges: dict[str, list], keys_df: DataFrame
    ) -> list[str]:
        """Return the files whose key range contains a key from ``keys_df``.

        Keys are bucketed by the range boundaries: one bucket per boundary and one per gap.
        Only non-empty bucket ids are collected to the driver, at most about four per file.
        """
        if not key_ranges:
            return []
        key = self.keys[0]
        boundaries = sorted(
            {bound for bounds in key_ranges.values() for bound in bounds}
        )
        boundaries_lit = typed_literal(
            boundaries, f"array<{keys_df.schema[key].dataType.simpleString()}>"
        )
        keys_with_boundaries = keys_df.select(key, boundaries_lit.alias("ends"))
        indexed_df = count_below(
            keys_with_boundaries, key, "ends", len(boundaries), "at"
        )
        buckets_df = indexed_df.selectExpr(
            f"2 * at + int(get(ends, at) <=> {key})"
        ).distinct()
        buckets = sorted(bucket for (bucket,) in buckets_df.collect())
        bucket_by_bound = {bound: 2 * i + 1 for i, bound in enumerate(boundaries)}
        return [
            file
            for file, (lower, upper) in key_ranges.items()
            if bisect_left(buckets, bucket_by_bound[lower])
            < bisect_left(buckets, bucket_by_bound[upper] + 1)
        ]

    def _ranges_path(self, part: str) -> str:
        return f"{self.folder}/{part}/_ranges.json"

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, load bigint")

    def _scan(self, parts: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema())
        return reader.parquet(*[f"{self.folder}/{part}" for part in parts])

    def _save(self, part: str, rows: DataFrame) -> None:
        writer = rows.to(self._stored_schema()).write.mode("overwrite")
        writer.option("maxRecordsPerFile", self.rows_per_file).parquet(
            f"{self.folder}/{part}"
        )
