"""Mix data sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from lapledger.llm.texts import get_run_offsets, sanitize_text
from lapledger.workspace import materialize

# Hashes are truncated to the number of bits a double can represent exactly.
_HASH_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    epochs: float = 1.0,
    seed: int = 0,
    numbered: bool = True,
    partition_bytes: int = 32 << 20,
    copies_per_run: int = 256,
) -> DataFrame:
    """Upsample or downsample documents so that each ``source`` gets its target share of the text, then shuffle them.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or an expression over the ``source``
    and ``size`` (bytes) columns, such as ``F.sqrt("size")``. The expected output size is ``epochs`` times the input
    bytes. A document's copy count is the Poisson quantile, at its source's rate, of a hash of ``seed`` and ``doc_id``.
    Sampling is therefore deterministic across runs and retries, and raising a source's weight only adds to its copies.

    Returns all columns, sorted by ascending ``shuffle_key``. If ``numbered`` is set, that key and a zero-based ``copy``
    index are added, replacing any columns with those names. A null source is treated as a separate source. Each
    document's size is its text length plus one byte, so empty and null texts are sampled too. Duplicate rows get the
    same count, and rows with a null id are hashed by text. If no source has a weight, the result is empty.
    """
    rates = compute_sampling_rates(docs, weights, epochs)
    output_bytes, max_rate = rates.agg(
        F.sum(col("rate") * col("size")), F.max("rate")
    ).first()
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        int((output_bytes or 0) // partition_bytes),
    )

    doc_hash = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), sanitize_text()))
    # Temporarily alias the input columns by position to avoid name collisions with internal columns.
    input_cols = {f"_{i}": name for i, name in enumerate(docs.columns)}
    aliased = docs.select("*", doc_hash, "source").toDF(
        *input_cols, "identity", "origin"
    )
    with_counts = aliased.join(rates, col("origin").eqNullSafe(col("source"))).select(
        *input_cols,
        "identity",
        arrow_udf(poisson_quantile, "long")(
            _hash_to_unit_interval(col("identity")), "rate"
        ).alias("copies"),
    )
    copy_batches = with_counts.filter(col("copies") > 0).withColumn(
        "first",
        explode(sequence(lit(0), col("copies") - 1, lit(copies_per_run).cast("long"))),
    )
    if (max_rate or 0) > copies_per_run:
        # Avoid skew: a tiny source with a large weight would otherwise be exploded by the few tasks that read it.
        copy_batches = copy_batches.repartition(num_partitions, "identity", "first")
    last_copy = least(col("first") + copies_per_run, col("copies")) - 1
    replicated = copy_batches.select(
        *input_cols, "identity", explode(sequence("first", last_copy)).alias("copy")
    )

    # The keys are uniformly distributed, so the partition ranges are known and the sort needs no sampling pass.
    shuffled = (
        replicated.select(
            *input_cols,
            "copy",
            _hash_to_unit_interval(xxhash64("identity", "copy")).alias("shuffle_key"),
        )
        .repartitionById(
            num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )
    added_cols = ("copy", "shuffle_key") if numbered else ()
    restored_cols = (
        col(alias).alias(name)
        for alias, name in input_cols.items()
        if name.lower() not in added_cols
    )
    return shuffled.select(*restored_cols, *added_cols)


def compute_sampling_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | Column, epochs: float = 1.0
) -> DataFrame:
    """Return each ``source`` with its ``size``, its ``target_share`` and the sampling ``rate`` needed to reach it."""
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be a finite number from 0")
    sizes = docs.groupBy("source").agg(
        F.sum(octet_length(sanitize_text()) + 1).alias("size")
    )
    weight = weights if isinstance(weights, Column) else _lookup_source_weight(weights)
    weighted = materialize(
        sizes.withColumn("weight", coalesce(weight.cast("double"), lit(0.0)))
    )
    total_bytes, total_weight, min_weight = weighted.agg(
        F.sum("size"), F.sum("weight"), F.min("weight")
    ).first()
    if min_weight is not None and not (min_weight >= 0 and math.isfinite(total_weight)):
        raise ValueError("weights must be finite numbers from 0")
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_bytes or 0)) / col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(chances: pa.Array, rates: pa.Array) -> pa.Array:
    """For each probability in [0, 1), return the smallest count at which the Poisson CDF exceeds it."""
    probabilities = chances.to_numpy()
    means = rates.to_numpy()
    counts = np.zeros(len(means), np.int64)
    sort_order = np.argsort(means)
    for indices in np.split(sort_order, get_run_offsets(means[sort_order])[1:-1]):
        if len(indices) and (mean := means[indices[0]]) > 0:
            # The tail mass outside this range is below double precision. Log space avoids underflow for large means.
            half_width = 10 * math.sqrt(mean) + 20
            support = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
            log_mass = np.concatenate([[0], np.cumsum(np.log(mean / support[1:]))])
            cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
            counts[indices] = support[
                np.searchsorted(
                    cumulative / cumulative[-1], probabilities[indices], "right"
                )
            ]
    return pa.array(counts)


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    non_null = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(non_null)).cast("array<string>"), lit(list(non_null.values()))
    )
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(
        weight_map[col("source").cast("string")]
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    return shiftrightunsigned(hash_col, 64 - _HASH_BITS) / float(1 << _HASH_BITS)
