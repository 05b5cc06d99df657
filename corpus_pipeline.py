"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its
result is checkpointed as Parquet in the shared directory, so losing an executor recomputes at most
one stage. All stages except the last return the columns of ``documents``.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstuse.llm.frames import (
    alias_passthrough_columns,
    restore_passthrough_columns,
    materialize,
)
from firstuse.llm.language import fit_language_model, filter_by_language
from firstuse.llm.lines import remove_duplicate_lines
from firstuse.llm.mixing import mix_sources
from firstuse.llm.packing import pack_documents, build_packed_sequences
from firstuse.llm.sampling import is_held_out
from firstuse.llm.simhash import drop_near_duplicates
from firstuse.llm.texts import WORD
from firstuse.llm.tokens import Tokenizer
from firstuse.session import build_session
from firstuse.sources.tables import Tables


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or have no clear language; correct ``lang``."""
    return filter_by_language(docs, fit_language_model(docs.filter(~is_held_out())))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that lose all their words and update ``n_chars``.

    Documents with null or empty text have no lines removed, so they are kept.
    """
    deduplicated = remove_duplicate_lines(
        docs.select("doc_id", "text", *alias_passthrough_columns(docs))
    )
    filtered = deduplicated.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD)
    )
    return restore_passthrough_columns(
        filtered, docs, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all rows with a null ID."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch at the target source weights; copies keep their ``doc_id``."""
    return restore_passthrough_columns(
        mix_sources(
            docs.select("doc_id", "text", "source", *alias_passthrough_columns(docs))
        ),
        docs,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents without dropping tokens; copies of a text never share a sequence."""
    tokenizer = Tokenizer(spark)
    placements = materialize(
        pack_documents(docs, tokenizer.count("text")), "placements"
    )
    return build_packed_sequences(docs, placements, tokenizer)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input gives empty output."""
    docs = Tables(spark, sf_dir).as_stored("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed sequences")
    arguments = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
