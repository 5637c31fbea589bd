"""Parallel reader for large CSV files with line breaks inside quoted values.

A line break is inside a value if and only if an odd number of quotes precedes it in the file. Each
file split is read as plain lines and its quotes are counted. The counts of the preceding splits
then determine its record boundaries, and only multiline records are reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
)

# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,"]*+),'


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any record in a file or folder spans multiple lines."""
    return not spark.read.text(path).filter(_flips() == 1).isEmpty()


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files with headers as string columns. A wrong header or malformed record raises."""
    fields, record = col("fields"), col("record")
    is_well_formed = (size(fields) == len(columns)) & (
        array_join(fields, ",") == record
    )
    values = [_unquote(fields[index]) for index in range(len(columns))]
    matches_header = lower(concat_ws(",", *values)) == ",".join(columns).lower()
    is_data = when(~col("is_header"), True).when(matches_header, False)

    def raise_parse_error(reason: str) -> Column:
        return raise_error(format_string(f"%s has {reason}: %.200s", "file", record))

    return (
        _read_raw_records(spark, path)
        .withColumn("record", regexp_replace(record, r"\r\z", ""))
        .filter(record != "")
        .withColumn(
            "fields", regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN))
        )
        .withColumn(
            "fields",
            when(is_well_formed, fields).otherwise(
                raise_parse_error("a malformed record")
            ),
        )
        .filter(is_data.otherwise(raise_parse_error("a wrong header")))
        .select(*values)
        .toDF(*columns)
    )


def _read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per unparsed CSV record, with columns ``file, is_header, record``."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("range"),
        _flips().alias("flips"),
        "value",
    )
    file_window = Window.partitionBy("file")
    unclosed_quote_error = raise_error(
        concat("file", lit(" has a quote that is never closed"))
    )
    preceding_flips = when(
        F.sum("flips").over(file_window) % 2 == 1, unclosed_quote_error
    ).otherwise(F.sum("flips").over(file_window.orderBy("range")) - col("flips"))
    splits_df = lines_df.groupBy("file", "range").agg(F.sum("flips").alias("flips"))

    split_window = Window.partitionBy("file", "range").orderBy("line")
    annotated_df = (
        lines_df.withColumn("line", monotonically_increasing_id())
        .join(
            splits_df.select("file", "range", preceding_flips.alias("earlier")),
            ["file", "range"],
        )
        .withColumn(
            "before", col("earlier") + F.sum("flips").over(split_window) - col("flips")
        )
        .withColumn(
            "is_header", (col("range") == 0) & (row_number().over(split_window) == 1)
        )
    )
    is_single_line = (col("flips") == 0) & (col("before") % 2 == 0)
    # A multiline record flips the quote state twice: on its first line and on its last.
    sorted_lines = sort_array(collect_list(struct("range", "line", "value")))["value"]
    multiline_df = (
        annotated_df.filter(~is_single_line)
        .groupBy("file", shiftright("before", 1))
        .agg(
            bool_or("is_header").alias("is_header"),
            array_join(sorted_lines, "\n").alias("value"),
        )
    )
    columns = "file", "is_header", col("value").alias("record")
    return (
        annotated_df.filter(is_single_line)
        .select(*columns)
        .union(multiline_df.select(*columns))
    )


def _flips() -> Column:
    """Return a line's quote parity: 1 for an odd count, which opens or closes a value, else 0."""
    return (octet_length("value") - octet_length(replace("value", lit('"')))) % 2


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))
