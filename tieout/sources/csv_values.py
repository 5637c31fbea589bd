"""Strict parsing of CSV strings into typed values.

Spark's built-in parsers read ``12,50`` as 1250, round ``10.999`` and accept ``2026`` as a date. In
an audit that would cause false and missed leaks, so values must match the expected format exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullifzero,
    quote,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_INTEGER_PATTERN = r"[+-]?\d+"
# The accepted format for each type, in the order tried during type inference.
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): rf"{_INTEGER_PATTERN}(\.\d+)?([eE]{_INTEGER_PATTERN})?",
    DateType(): r"(\d{4}|[+-]\d{4,})-\d\d-\d\d",
    BooleanType(): "(?i:true|false)",
}


def parse_values(raw_df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Cast strings to ``schema``. Reading a bad value raises with its source, column and value."""

    def parse_column(field: StructField) -> Column:
        value = _quoted_column(field.name)
        dtype = field.dataType
        if isinstance(dtype, StringType):
            return value
        message = f"{source}: column {field.name} needs a {dtype.simpleString()} value, but holds "
        parse_error = when(
            value.isNotNull(), raise_error(concat(lit(message), quote(value)))
        )
        return coalesce(_try_parse(value, dtype), parse_error).alias(field.name)

    return raw_df.select(*map(parse_column, schema))


def infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    """Infer the first type that parses each whole column; string if none does or it is all null."""

    def find_type_index(name: str) -> Column:
        value = _quoted_column(name)
        matches = (
            count(_try_parse(value, dtype)) == nullifzero(count(value))
            for dtype in _TYPE_PATTERNS
        )
        return array_position(array(*matches), True)

    candidate_types = [StringType(), *_TYPE_PATTERNS]
    type_indices = raw_df.agg(*map(find_type_index, columns)).first() if columns else ()
    return {name: candidate_types[index] for name, index in zip(columns, type_indices)}


def _try_parse(value: Column, dtype: DataType) -> Column:
    """Parse a string as ``dtype``, returning null if it is malformed or out of range."""
    if isinstance(dtype, DecimalType):
        pattern = rf"{_INTEGER_PATTERN}(\.\d{{0,{dtype.scale}}})?"
    elif dtype in _TYPE_PATTERNS:
        pattern = _TYPE_PATTERNS[dtype]
    else:
        raise TypeError(f"A CSV column cannot be read as {dtype.simpleString()}")
    return when(value.rlike(rf"\A{pattern}\z"), value.try_cast(dtype))


def _quoted_column(name: str) -> Column:
    """Reference a column whose name may contain dots or backticks, as in external CSV headers."""
    return col(f"`{name.replace('`', '``')}`")
