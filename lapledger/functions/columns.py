"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so predicate pushdown cannot inline an expensive parse into each filter."""
    return explode(array(expr))
