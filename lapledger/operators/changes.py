"""Change detection between incoming and stored data. Value comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, when

from lapledger.functions.text import concat_matching_labels
from lapledger.operators.joins import lookup_join

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "kept"


def classify_changes(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Classify each incoming row as inserted, updated or unchanged. ``stored`` must be unique by ``key``.

    Adds ``change_kind``, ``changed_columns`` (comma-separated column names) and ``stored``
    (a struct of the stored values, null for a new key). Compares values rather than hashes, so
    a hash collision cannot hide a change.
    """
    existing = stored.select(*key, struct(*compare_cols).alias("stored"))
    changed = concat_matching_labels(
        {name: ~col(name).eqNullSafe(col("stored")[name]) for name in compare_cols}
    )
    change_kind = (
        when(col("stored").isNull(), INSERTED)
        .when(changed != "", UPDATED)
        .otherwise(UNCHANGED)
    )
    return incoming.join(existing, list(key), "left").withColumns(
        {"changed_columns": changed, "change_kind": change_kind}
    )


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return incoming rows that have a new key or sort after that key's latest stored row on ``order_by``."""
    high_water_marks = stored.groupBy(*key).agg(
        F.max(struct(*order_by)).alias("_stored")
    )
    return (
        lookup_join(incoming, high_water_marks, list(key), "left")
        .filter(col("_stored").isNull() | (struct(*order_by) > col("_stored")))
        .select(*incoming.columns)
    )


def symmetric_except_all(
    left: DataFrame, right: DataFrame, names: tuple[str, str], block_size: int = 100_000
) -> DataFrame:
    """Compute ``EXCEPT ALL`` in both directions in one pass. ``side`` names the DataFrame with the extra row.

    Heavily duplicated rows are expanded in blocks of ``block_size`` to spread the work across tasks.
    """
    columns = left.columns
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    net_counts = (
        signed.groupBy(*columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(col("_balance") != 0)
    )
    blocks = net_counts.select(
        when(col("_balance") > 0, names[0]).otherwise(names[1]).alias("side"),
        *columns,
        explode(sequence(F.abs("_balance"), lit(1), lit(-block_size))).alias(
            "_remaining"
        ),
    )
    copies = sequence(lit(1), least("_remaining", lit(block_size)))
    return (
        blocks.repartition(*blocks.columns)
        .withColumn("_copy", explode(copies))
        .select("side", *columns)
    )
