"""Queries that run each corpus operator on the ``documents`` table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.llm.exact import ExactDeduplicator
from firstuse.llm.language import fit_language_model, identify_languages
from firstuse.llm.lines import remove_duplicate_lines
from firstuse.llm.mixing import mix_sources
from firstuse.llm.packing import pack_documents
from firstuse.llm.quality import clean_documents
from firstuse.llm.sampling import is_held_out
from firstuse.llm.sharding import assign_shards, write_shards
from firstuse.llm.simhash import near_duplicate_groups
from firstuse.llm.substrings import remove_repeated_passages
from firstuse.llm.texts import SPACES
from firstuse.llm.tokens import Tokenizer
from firstuse.llm.toxicity import DEFAULT_THRESHOLD, detect_toxicity
from firstuse.sources.scratch import scratch_folder
from firstuse.sources.tables import Tables

SHARDS = 24
# Bytes stored per document in addition to its text, to hold the id.
RECORD_OVERHEAD_BYTES = 8


def _load_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).as_stored("documents")


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint, near-duplicate group and ``kept`` flag."""
    return near_duplicate_groups(_load_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the rest."""
    kept_words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    digest = F.sha2(kept_words, 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(_load_documents(spark, sf_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequence and offset for each chunk of each tokenized document."""
    return pack_documents(
        _load_documents(spark, sf_dir), Tokenizer(spark).count("text")
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(_load_documents(spark, sf_dir))


def ring_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write shards balanced by row count; return each document's size, checksum and placement."""
    assigned = assign_shards(_load_documents(spark, sf_dir), SHARDS)
    output_dir = scratch_folder(spark, "shards")
    write_shards(assigned, output_dir)
    encoded = F.coalesce("text", F.lit("")).cast("binary")
    written = spark.read.schema(assigned.schema).parquet(output_dir)
    return written.select(
        "doc_id",
        (F.octet_length(encoded).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(encoded).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def toxicity_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the default and per-language thresholds."""
    labels = Tables(spark, sf_dir).as_stored("labels").filter(~is_held_out())
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return detect_toxicity(_load_documents(spark, sf_dir), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = _load_documents(spark, sf_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id retained for that group."""
    corpus_path = Tables(spark, sf_dir).path("documents")
    state_dir = scratch_folder(spark, "exact-dedup")
    decisions = ExactDeduplicator(spark, corpus_path, state_dir).decisions()
    return decisions.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return remove_duplicate_lines(
        _load_documents(spark, sf_dir).select("doc_id", "text")
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, removed line counts per rule and ``kept`` flag."""
    return clean_documents(
        _load_documents(spark, sf_dir).select("doc_id", "text")
    ).drop("text")
