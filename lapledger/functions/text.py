"""Column expressions for validating and cleaning strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, regexp_replace, when

from lapledger.functions.columns import ColumnOrName, as_column

_WHITE_SPACE = r"\p{IsWhite_Space}"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return true if the entire string matches. Unlike a ``$`` anchor, this does not ignore a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_filled(text: ColumnOrName) -> Column:
    """Return true if the string is neither null nor empty. Whitespace-only strings count as non-empty."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is empty or contains only Unicode whitespace. Null input returns null."""
    return matches(text, f"{_WHITE_SPACE}*+")


def blank_to_zero(text: ColumnOrName) -> Column:
    """Replace blank strings with ``'0'``, the sentinel used in the published tables. Nulls are preserved."""
    return when(is_blank(text), "0").otherwise(as_column(text))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank strings with null."""
    return when(~is_blank(text), as_column(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including carriage returns."""
    return regexp_replace(text, rf"\A{_WHITE_SPACE}+|{_WHITE_SPACE}+\z", "")


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in input order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
