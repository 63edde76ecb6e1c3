"""DataFrame-level cleaning and union helpers."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame

from lapledger.functions.text import blank_to_zero


def fill_blanks_with_zero(df: DataFrame, except_in: Collection[str] = ()) -> DataFrame:
    """Replace blanks with ``'0'`` in all string columns, skipping those in ``except_in`` (usually keys)."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in except_in
    ]
    return df.withColumns({name: blank_to_zero(name) for name in string_cols})


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
