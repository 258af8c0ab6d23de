"""Strict parsing of delimited text fields. Malformed fields yield null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 digits always fit in a bigint. Neither pattern allows a sign, an exponent or non-ASCII digits.
INTEGER_PATTERN = r"\A *[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"\A *[0-9]+(\.[0-9]+)? *\z"


def split_fields(line: Column, separator: str, limit: int = -1) -> Column:
    """Split a line on a literal separator into at most ``limit`` fields. A null line is treated as empty."""
    if not separator:
        raise ValueError("the separator must not be empty")
    escaped_separator = "".join(
        char if char.isalnum() else "\\" + char for char in separator
    )
    return F.split(F.coalesce(line, F.lit("")), escaped_separator, limit)


def text_field(fields: Column, index: int) -> Column:
    """Return a field verbatim, or an empty string if the index is out of range."""
    return F.coalesce(F.get(fields, index), F.lit(""))


def integer_field(fields: Column, index: int) -> Column:
    """Parse a field as a bigint, ignoring leading and trailing spaces."""
    field = F.get(fields, index)
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def decimal_field(fields: Column, index: int) -> Column:
    """Parse a field as a double, ignoring leading and trailing spaces."""
    field = F.get(fields, index)
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
