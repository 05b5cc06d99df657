"""Incremental exact deduplication of an append-only corpus using stateful streaming.

Structured Streaming aggregates each new file into keyed state in RocksDB. There is no watermark,
so state never expires. For each digest, the state holds the id of the canonical row, a locator for
its content (file and row index) and the group size; it holds no text. When a digest occurs more
than once, every duplicate is compared byte for byte with the text at the locator. Verified rows
are recorded without their text, so later calls read only the new files and the files referenced
by the locators of matching digests.

Only built-in Spark functions are used.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.llm.frames import evaluate_once, session_settings, materialize
from firstuse.llm.skew import skew_join
from firstuse.sources.files import child_names, is_complete
from firstuse.sources.scratch import scratch_folder
from firstuse.streaming.deliveries import start

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CHECKED_SCHEMA = (
    "file string, row bigint, doc_id bigint, digest string, collides boolean"
)


def normalise_text(text: Column | str) -> Column:
    """Lowercase ASCII letters only, treating null as an empty string."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_lowercased = F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return F.when(is_ascii, F.lower(text)).otherwise(ascii_lowercased)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates the Parquet file or folder at ``corpus``, keeping its state in ``folder``.

    Files may be added between calls, but must not be modified or deleted. Later calls, even from
    another application, resume from the checkpoint and ingest only new files. ``digest`` may be any
    hash function, since collisions are resolved by comparing the texts byte for byte.
    """

    spark: SparkSession
    corpus: str
    folder: str
    files_per_batch: int = 10_000
    digest: Callable[[Column], Column] = sha256

    def ingest(self) -> None:
        """Update the state with the files added since the last call."""
        # A streaming source requires a directory or a glob; this glob also matches a single file.
        parent, slash, name = self.corpus.rstrip("/").rpartition("/")
        stream_df = (
            self.spark.readStream.schema(self._files().schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(f"{parent}{slash}{{{name}}}")
        )
        state_df = (
            self._digested(stream_df)
            .groupBy("digest")
            .agg(*_duplicate_group_aggregates())
        )
        with session_settings(self.spark, STATE_STORE_CONF):
            query = start(
                state_df.writeStream.outputMode("update").format("noop"), self.folder
            )
        query.awaitTermination()

    def state(self) -> DataFrame:
        """Return the ``keeper`` (``doc_id`` and ``locator``) and group ``size`` per ``digest``."""
        state_df = self.spark.read.format("statestore").load(f"{self.folder}/progress")
        return state_df.select("key.*", "value.*").toDF("digest", "keeper", "size")

    def decisions(self) -> DataFrame:
        """Ingest new files and return a deduplication decision for every row in the corpus.

        Rows are duplicates if their texts match after :func:`normalise_text`, and the highest
        ``doc_id`` in each group is kept. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
        ``digest`` and ``locator``. Null ids sort lowest. Ties on id go to the last row by file and
        row index, so exactly one row per group is kept. Empty input produces empty output.
        """
        # List files before ingesting, so the state covers all of them even if more are arriving.
        corpus_df = self._files()
        self.ingest()
        with session_settings(self.spark, STATE_STORE_CONF):
            state_df = materialize(self.state(), "digests")
        self._check_arrivals(corpus_df, state_df)
        resolved_df = self._without_collisions(
            skew_join(self._checked_rows(), state_df, ["digest"])
        )
        return resolved_df.selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "size AS group_size",
            "locator = keeper.locator AS kept",
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the rows that :meth:`decisions` keeps, with all columns unchanged."""
        canonical_df = self.decisions().filter("kept")
        corpus_df = self._files()
        located_df = corpus_df.select(
            F.struct("*").alias("row"), _row_locator(corpus_df)
        )
        return located_df.join(canonical_df, "locator", "left_semi").select("row.*")

    def _files(self) -> DataFrame:
        return self.spark.read.parquet(self.corpus)

    def _digested(self, corpus_df: DataFrame) -> DataFrame:
        digest = self.digest(F.col("text")).cast("string")
        return _read_with_locator(corpus_df).withColumn("digest", evaluate_once(digest))

    def _checked_rows(self) -> DataFrame:
        """Read the verified rows from each load's folder, skipping incomplete writes."""
        parent = f"{self.folder}/checked"
        load_names = [
            name for name in child_names(self.spark, parent) if name.startswith("load-")
        ]
        load_paths = [f"{parent}/{name}" for name in load_names]
        completed_paths = [path for path in load_paths if is_complete(self.spark, path)]
        verified_df = self.spark.read.schema(_CHECKED_SCHEMA).parquet(*completed_paths)
        locator = F.struct("file", "row").alias("locator")
        return verified_df.select("doc_id", "digest", locator, "collides")

    def _with_text(self, df: DataFrame) -> DataFrame:
        """Look up ``text`` by each row's ``locator``, scanning only the referenced files."""
        locators_df = materialize(df, "locators")
        texts_df = (
            _read_with_locator(self._files())
            .filter(_build_file_filter(locators_df))
            .select("locator", "text")
        )
        return materialize(locators_df.join(texts_df, "locator"), "located-texts")

    def _check_arrivals(self, corpus_df: DataFrame, state_df: DataFrame) -> None:
        """Check rows from unverified files for hash collisions and record the results."""
        verified_df = self._checked_rows()
        new_df = self._digested(corpus_df).filter(~_build_file_filter(verified_df))
        candidate_text = F.when(F.col("size") > 1, F.col("text"))
        joined_df = skew_join(new_df, state_df, ["digest"]).withColumn(
            "text", candidate_text
        )
        pending_df = materialize(joined_df, "digest-hits")
        if pending_df.isEmpty():
            return
        candidates_df = pending_df.filter("size > 1").drop("doc_id")
        collisions_df = _find_hash_collisions(
            candidates_df.unionByName(
                self._with_text(_get_reference_rows(candidates_df, verified_df))
            )
        )
        flagged_df = skew_join(
            pending_df.drop("size", "text"), collisions_df, ["digest"], "left"
        )
        results_df = flagged_df.selectExpr(
            "locator.*", "doc_id", "digest", "size IS NOT NULL AS collides"
        )
        writer = results_df.withColumn("doc_id", F.col("doc_id").cast("long")).write
        writer.parquet(f"{self.folder}/checked/load-{uuid.uuid4().hex}")

    def _without_collisions(self, df: DataFrame) -> DataFrame:
        """Resolve hash collisions by regrouping the affected rows on their full text."""
        collisions_df = materialize(
            df.filter("collides").select("digest", "size").distinct(), "collided"
        )
        if collisions_df.isEmpty():
            return df
        collision_free_df = skew_join(df, collisions_df, ["digest"], "left_anti")
        colliding_df = skew_join(df, collisions_df, ["digest"], "left_semi")
        texts_df = self._with_text(colliding_df.drop("keeper", "size"))
        groups_df = materialize(
            texts_df.groupBy("digest", "text").agg(*_duplicate_group_aggregates()),
            "true-groups",
        )
        return collision_free_df.unionByName(
            texts_df.join(groups_df, ["digest", "text"]).drop("text")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet and return :meth:`ExactDeduplicator.kept_documents` for it."""
    spark = docs.sparkSession
    folder = scratch_folder(spark, "exact-dedup")
    docs.write.parquet(f"{folder}/corpus")
    return ExactDeduplicator(spark, f"{folder}/corpus", folder).kept_documents()


def _row_locator(corpus_df: DataFrame) -> Column:
    metadata = corpus_df.metadataColumn("_metadata")
    # Streaming and batch reads use different numbers of slashes in URIs that have no host.
    file_path = F.replace(metadata["file_path"], F.lit(":///"), F.lit(":/"))
    return F.struct(file_path.alias("file"), metadata["row_index"].alias("row")).alias(
        "locator"
    )


def _read_with_locator(corpus_df: DataFrame) -> DataFrame:
    located_df = corpus_df.select("doc_id", "text", _row_locator(corpus_df))
    return located_df.withColumn("text", evaluate_once(normalise_text("text")))


def _build_file_filter(df: DataFrame) -> Column:
    """Build a ``locator`` predicate that prunes a scan to the files referenced by ``df``.

    The paths are collected to the driver. They are a subset of the corpus file listing, which
    every scan already holds.
    """
    paths = [path for (path,) in df.select("locator.file").distinct().collect()]
    return F.col("locator.file").isin(paths)


def _duplicate_group_aggregates() -> tuple[Column, Column]:
    return F.max(F.struct("doc_id", "locator")).alias("keeper"), F.count("*").alias(
        "size"
    )


def _get_reference_rows(candidates_df: DataFrame, verified_df: DataFrame) -> DataFrame:
    """Return the current and previous canonical rows to compare duplicate candidates against.

    Rows already in ``candidates_df`` are excluded. Verified duplicates have been compared with each
    other, so one representative per digest is enough.
    """
    groups_df = materialize(
        candidates_df.select("digest", "keeper", "size").distinct(), "hit-digests"
    )
    previous_df = skew_join(verified_df, groups_df, ["digest"], "left_semi")
    canonical_df = groups_df.union(
        previous_df.groupBy("digest").agg(*_duplicate_group_aggregates())
    )
    references_df = canonical_df.select("digest", "keeper.locator").subtract(
        candidates_df["digest", "locator"]
    )
    return references_df.join(groups_df, "digest")


def _find_hash_collisions(candidates_df: DataFrame) -> DataFrame:
    """Return ``digest`` and ``size`` for groups where a text differs from the canonical row's."""
    is_canonical = F.expr("locator = keeper.locator")
    canonical_df = candidates_df.filter(is_canonical).selectExpr(
        "digest", "size", "text AS kept_text"
    )
    duplicates_df = candidates_df.filter(~is_canonical).select(
        "digest", "locator", "text"
    )
    mismatched_df = skew_join(duplicates_df, canonical_df, ["digest"]).filter(
        "text != kept_text"
    )
    return materialize(
        mismatched_df.select("digest", "size").distinct(), "digest-collisions"
    )
