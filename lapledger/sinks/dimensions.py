"""Dimension tables with one row per entity and stable surrogate keys.

Each attribute is stored with the ordering values of its source record. Merges therefore produce the
same values regardless of how the input is batched, replayed or delayed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from lapledger.operators.cleaning import union_by_name
from lapledger.operators.keys import (
    find_orphan_keys,
    generate_surrogate_key,
    find_duplicate_keys,
    assert_no_violations,
)
from lapledger.sinks.versioned import KeyedTable


@dataclass(frozen=True)
class Dimension:
    """Specification of a dimension's keys, attributes and merge order.

    Each attribute takes its latest value by ``order``, or its latest non-null value with ``skips_nulls``.
    ``attributes`` maps column names to their types.
    """

    name: str
    surrogate_key: str
    natural_key: Sequence[str]
    attributes: Mapping[str, str]
    order: Sequence[str]
    skips_nulls: bool = False


class DimensionTable:
    """A persisted dimension that tracks the first and last season in which each entity was seen."""

    def __init__(self, spark: SparkSession, folder: str, dimension: Dimension) -> None:
        self.dimension = dimension
        self._table = KeyedTable(
            spark, f"{folder}/{dimension.name}", dimension.natural_key
        )

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return one row per entity."""
        return self._table.read().drop(
            *(f"{name}_seen" for name in self.dimension.attributes)
        )

    def keys(self) -> DataFrame:
        """Return the natural and surrogate key of every entity."""
        return self._table.read().select(*self._table.key, self.dimension.surrogate_key)

    def merge(self, *source_dfs: DataFrame) -> None:
        """Upsert entities, writing only new or changed rows.

        A source DataFrame that lacks an attribute's column does not affect that attribute.
        """
        key = self.dimension.surrogate_key
        entities = union_by_name(*map(self._as_entities, source_dfs))
        if not self.exists():
            self._table.replace(
                self._fold(entities).withColumn(
                    key, generate_surrogate_key(self._table.key)
                )
            )
            return
        max_key = self.keys().agg(zeroifnull(F.max(key))).first()[0]
        existing = self._table.rows_for(entities)
        merged = self._fold(union_by_name(entities, existing))
        keyed = merged.withColumn(
            key, coalesce(key, generate_surrogate_key(self._table.key, above=max_key))
        )
        self._table.upsert(keyed.exceptAll(existing.select(keyed.columns)))

    def _as_entities(self, source_df: DataFrame) -> DataFrame:
        """Project source records onto the stored schema, dropping those with a null or empty natural key column."""
        spec = self.dimension
        columns = [lit(None).cast("bigint").alias(spec.surrogate_key)]
        for name, data_type in spec.attributes.items():
            value = (col(name) if name in source_df.columns else lit(None)).cast(
                data_type
            )
            is_provided = (
                value.isNotNull()
                if spec.skips_nulls
                else lit(name in source_df.columns)
            )
            columns += [
                value.alias(name),
                when(is_provided, struct(*spec.order)).alias(f"{name}_seen"),
            ]
        for name in spec.natural_key:
            source_df = source_df.filter(col(name).cast("string") != "")
        season_cols = (
            col("season_year").alias(name) for name in ("first_season", "last_season")
        )
        return source_df.select(*spec.natural_key, *columns, *season_cols)

    def _fold(self, rows: DataFrame) -> DataFrame:
        spec = self.dimension
        columns = [F.max(spec.surrogate_key).alias(spec.surrogate_key)]
        for name in spec.attributes:
            # A correction ties with the stored value on source order, so prefer the row with no surrogate key yet.
            seen_col = f"{name}_seen"
            recency = when(
                isnotnull(seen_col), struct(seen_col, isnull(spec.surrogate_key))
            )
            columns += [
                max_by(name, recency).alias(name),
                F.max(seen_col).alias(seen_col),
            ]
        return rows.groupBy(*spec.natural_key).agg(
            *columns,
            F.min("first_season").alias("first_season"),
            F.max("last_season").alias("last_season"),
        )


def with_keys(rows: DataFrame, *dimensions: DimensionTable) -> DataFrame:
    """Add each dimension's surrogate key by joining on its natural key. Unmatched rows get null."""
    for table in dimensions:
        rows = rows.join(table.keys(), list(table.dimension.natural_key), "left")
    return rows


def validate_dimension_keys(*tables: DimensionTable | KeyedTable | DataFrame) -> None:
    """Raise if a dimension has duplicate surrogate keys or lacks a key that another table references."""
    table_dfs = {
        table: table if isinstance(table, DataFrame) else table.read()
        for table in tables
    }
    violations = {}
    for table, entities in table_dfs.items():
        if isinstance(table, DimensionTable):
            name, key = table.dimension.name, table.dimension.surrogate_key
            violations[f"repeated {key} in {name}"] = find_duplicate_keys(
                entities, [key]
            )
            references = [
                df.select(key)
                for other, df in table_dfs.items()
                if other is not table and key in df.columns
            ]
            if references:
                violations[f"{key} missing from {name}"] = find_orphan_keys(
                    union_by_name(*references), entities, key
                )
    assert_no_violations(violations)
