"""Many-to-one join for potentially skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that is unique by ``key``, allowing Spark to split hot keys across tasks.

    Adaptive query execution (AQE) only splits a skewed join if both sides are shuffled for it. A table just grouped
    by the join key skips that shuffle, so all rows of a hot key would go to one task. The no-op ``coalesce`` discards
    the known partitioning to force the shuffle. It adds no cost when the table is small enough to broadcast.
    """
    return rows.join(
        table.coalesce(_PARTITION_COUNT_UPPER_BOUND),
        key if isinstance(key, str) else list(key),
        how,
    )
