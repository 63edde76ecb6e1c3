"""Surrogate key generation, and checks for uniqueness and referential integrity."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

_KEY_BUCKETS = 1 << 20


class IntegrityError(RuntimeError):
    """Raised when written tables violate an integrity constraint."""


def generate_surrogate_key(natural_key: Sequence[str], above: int = 0) -> Column:
    """Generate a surrogate key greater than ``above`` for each row. Rows must be unique by ``natural_key``.

    Rows are hashed into many small buckets and numbered within each. The result is deterministic and avoids
    both the collisions of a plain hash and the global sort needed for sequential IDs.
    """
    bucket = pmod(xxhash64(*natural_key), lit(_KEY_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*natural_key)).cast("long")
        - 1
    )
    return row_index * _KEY_BUCKETS + bucket + above + 1


def find_duplicate_keys(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their counts."""
    return table.groupBy(*key).count().filter(col("count") > 1)


def find_orphan_keys(table: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null foreign key values that are missing from the parent table."""
    return (
        table.select(key).dropna().distinct().join(parent.select(key), key, "left_anti")
    )


def assert_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Run all checks in one Spark action and raise ``IntegrityError`` if any violation DataFrame is non-empty."""
    labelled_dfs = (
        df.select(lit(description).alias("problem"))
        for description, df in violations.items()
    )
    violation_counts = (
        reduce(DataFrame.unionByName, labelled_dfs).groupBy("problem").count().collect()
    )
    if violation_counts:
        raise IntegrityError(
            "; ".join(
                sorted(f"{problem}: {count}" for problem, count in violation_counts)
            )
        )
