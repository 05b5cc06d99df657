"""Mix sources to target weights by Poisson resampling, using built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstuse.functions.literals import map_lookup
from firstuse.llm.frames import (
    alias_passthrough_columns,
    evaluate_once,
    repeat_rows,
    restore_passthrough_columns,
    materialize,
    uniform,
)
from firstuse.operators.joins import join_lookup
from firstuse.operators.ordering import rank_rows
from firstuse.sources.scratch import materialise

TEMPERATURE = 2.0


def _document_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``volume``, ``target_share`` and sampling ``rate`` of each ``source``.

    A document's volume is its UTF-8 byte length plus one for the end of the document. The mixture's
    target volume is ``epochs`` times the corpus volume. ``weights`` are normalized to sum to 1 over
    the sources present, and unlisted sources get zero weight. By default, a source's weight is
    ``volume ** (1 / temperature)``, which upsamples small sources. Null is a separate source.
    """
    if not (temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "temperature must be positive, and epochs finite and not negative"
        )
    if weights is None:
        weight = F.pow("volume", 1 / temperature)
    elif all(0 <= value < math.inf for value in weights.values()):
        named_weights = {
            source: float(value)
            for source, value in weights.items()
            if source is not None
        }
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(
            F.coalesce(map_lookup("source", named_weights, "double"), F.lit(0.0))
        )
    else:
        raise ValueError("weights must be finite and not negative")
    volumes = docs.groupBy("source").agg(F.sum(_document_bytes()).alias("volume"))
    sources = materialize(volumes.withColumn("weight", weight), "source-volumes")
    total_volume, total_weight = sources.agg(F.sum("volume"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_volume or 0)) / F.col("volume")
    return sources.select(
        "source", "volume", share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Probability masses are tracked in log space to avoid underflow at large rates. The search stops
    ten standard deviations above the mean, where the CDF equals 1 to double precision.
    """

    def make_state(log_mass: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_mass.alias("log_mass"), cdf.alias("below"), count.alias("count")
        )

    def step(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_mass"])
        next_state = make_state(acc["log_mass"] + F.log(rate / count), cdf, count)
        return F.when(cdf < probability, next_state).otherwise(acc)

    counts = F.sequence(F.lit(1), F.ceil(rate + 10 * F.sqrt(rate) + 10))
    return F.aggregate(
        counts, make_state(-rate, F.lit(0.0), F.lit(0).cast("long")), step
    )["count"]


def _with_identity_hash(df: DataFrame, seed: int) -> DataFrame:
    """Replace ``doc_id`` and ``text`` with an ``identity`` hash that differs even for duplicates.

    Duplicates are numbered so they do not all sample the same count and sort into one partition.
    Only rows with a duplicate ID are shuffled for this, and large groups are numbered in ranges.
    """
    hashes = {
        "key": F.xxhash64("doc_id"),
        "identity": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }
    hashed = df.withColumns(hashes).drop("doc_id", "text")
    key_counts = hashed.groupBy("key").agg(F.count("*").alias("size"))
    duplicate_keys = materialize(key_counts.filter("size > 1"), "repeated-ids")
    if duplicate_keys.isEmpty():
        return hashed
    with_counts = join_lookup(hashed, duplicate_keys, ["key"])
    duplicates = with_counts.filter("size > 1").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    ranked = rank_rows(materialise(duplicates), ["serial"], by=["identity"]).withColumn(
        "identity", F.expr("if(row_pos = 1, identity, xxhash64(identity, row_pos))")
    )
    return (
        with_counts.filter("size IS NULL")
        .drop("size")
        .unionByName(ranked.select(*hashed.columns))
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    epochs: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle globally.

    The mean is the source's rate from :func:`compute_source_rates`, so each source's expected share
    of the result equals its target. Adds ``n_copies``, ``copy`` (zero-based) and ``shuffle_key``,
    by which the result is sorted. Documents with a sampled count of 0 are dropped.

    Sampling uses a hash of the seed, ``doc_id`` and text, so it is deterministic across task
    retries. Rows with the same ID and text are sampled independently, in read order. Nulls in
    either column are hashed like any other value. Empty input gives an empty result.
    """
    # Wrap the join key in a struct for null-safe equality, so the null source also gets its rate.
    source_key = F.struct("source").alias("source")
    rates = compute_source_rates(docs, weights, temperature, epochs).select(
        source_key, "rate"
    )
    hashed = _with_identity_hash(
        docs.select(source_key, "doc_id", "text", *alias_passthrough_columns(docs)),
        seed,
    )
    with_rates = join_lookup(hashed, rates, ["source"])
    n_copies = poisson_quantile(F.col("rate"), uniform("identity"))
    return restore_passthrough_columns(
        repeat_rows(
            with_rates.withColumn("n_copies", evaluate_once(n_copies)),
            "n_copies",
            "copy",
        ),
        docs,
        n_copies=F.col("n_copies"),
        copy=F.col("copy"),
        shuffle_key=F.xxhash64("identity", "copy"),
    ).orderBy("shuffle_key")
