"""Within-group pair generation, for outputs that are inherently pairwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapledger.operators.groups import with_group_totals


def generate_member_pairs(
    df: DataFrame, group: Sequence[str], member_col: str, block_size: int = 256
) -> DataFrame:
    """Self-join each group into pairs of row structs ``a`` and ``b``, where ``a`` has the smaller ``member_col``.

    Groups larger than ``block_size`` are hashed into blocks. Each pair of blocks gets its own salted join
    key, which spreads the work for a large group across the cluster.
    """
    row = struct(*(name for name in df.columns if name not in group))
    sized = with_group_totals(df, group, ceil(count("*") / block_size).alias("_blocks"))
    row_block = pmod(xxhash64(row), col("_blocks"))
    all_blocks = explode(sequence(lit(0), col("_blocks") - 1))
    left = sized.select(
        *group,
        row.alias("a"),
        row_block.alias("_block_a"),
        all_blocks.alias("_block_b")
    )
    right = sized.select(
        *group,
        row.alias("b"),
        all_blocks.alias("_block_a"),
        row_block.alias("_block_b")
    )
    join_key = [*group, "_block_a", "_block_b"]
    return (
        left.repartition(*join_key)
        .join(right, join_key)
        .filter(col("a")[member_col] < col("b")[member_col])
        .select(*group, "a", "b")
    )
