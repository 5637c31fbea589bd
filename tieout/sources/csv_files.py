"""Read and write UTF-8 CSV (RFC 4180) with a header, ISO dates and empty fields for nulls.

All strings round-trip unchanged, except that empty strings are read back as null. Values are
read as strings and then parsed strictly, and files of any size are read in parallel.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from tieout.distributed.files import FileSystem, join_path
from tieout.sources.csv_records import has_quoted_line_breaks, read_records
from tieout.sources.csv_values import infer_types, parse_values

WHOLE_FILE_BYTES_SETTING = "spark.tieout.wholeCsvFileBytes"
_DEFAULT_WHOLE_FILE_BYTES = 16 * 2**20

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would then be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": False}
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": ""}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame of any size to a new folder of CSV files, each with a header."""
    df.write.options(**_WRITE_OPTIONS).csv(folder)


def write_csv_file(report_df: DataFrame, path: str) -> None:
    """Write a small report to a single CSV file, atomically replacing any existing file."""
    folder = posixpath.dirname(path)
    fs = FileSystem(report_df.sparkSession, folder)
    with fs.make_temporary_folder(folder, "_draft") as temp_dir:
        parts_dir = join_path(temp_dir, "parts")
        report_df.coalesce(1).write.options(**_WRITE_OPTIONS, maxRecordsPerFile=0).csv(
            parts_dir
        )
        (part_file,) = (name for name in fs.names(parts_dir) if name.endswith(".csv"))
        fs.move(join_path(parts_dir, part_file), path, replace=True)


def read_csv(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """Read a file or folder with ``schema``, or as strings if None. Bad headers or values raise."""
    if schema is None:
        return _read_as_strings(spark, path, None)
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return parse_values(
        _read_as_strings(spark, path, string_schema), schema, posixpath.basename(path)
    )


def read_csv_inferred(
    spark: SparkSession, path: str, like: StructType | None = None
) -> DataFrame:
    """Read a file or folder in place, inferring column types from a full scan.

    Inference reads an ID such as 007 as a number and money as floating point, and cannot type an
    all-null column. In those cases, the type in ``like`` takes precedence if it has the column.
    """
    raw_df = _read_as_strings(spark, path, None)
    known_types = {field.name: field.dataType for field in like or ()}
    inferred_types = infer_types(
        raw_df, [c for c in raw_df.columns if known_types.get(c) != StringType()]
    )
    fields = [
        StructField(
            name,
            _lossless_type(
                inferred_types.get(name, StringType()), known_types.get(name)
            ),
        )
        for name in raw_df.columns
    ]
    return parse_values(raw_df, StructType(fields), posixpath.basename(path))


def _read_as_strings(
    spark: SparkSession, path: str, schema: StructType | None
) -> DataFrame:
    """Read all values as strings, using the cheapest of three equivalent strategies.

    Spark cannot split a file in multiline mode. Small files need no splitting, and most large
    files have no quoted line breaks. Only the remaining files need their records reassembled.
    """
    multiline_df = spark.read.options(**_READ_OPTIONS).csv(path, schema, multiLine=True)
    (max_file_bytes,) = (
        spark.read.load(path, format="binaryFile").agg(F.max("length")).first()
    )
    threshold_bytes = int(
        spark.conf.get(WHOLE_FILE_BYTES_SETTING, str(_DEFAULT_WHOLE_FILE_BYTES))
    )
    if (max_file_bytes or 0) <= threshold_bytes:
        return multiline_df
    if has_quoted_line_breaks(spark, path):
        return read_records(spark, path, multiline_df.columns)
    return spark.read.options(**_READ_OPTIONS).csv(path, multiline_df.schema)


def _lossless_type(inferred: DataType, known: DataType | None) -> DataType:
    if known and (
        isinstance(known, StringType) or isinstance(inferred, (DoubleType, StringType))
    ):
        return known
    return inferred
