"""Read and write folders of canonical tables, each a file or folder named ``<table>.<format>``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tieout.distributed.files import FileSystem, join_path
from tieout.distributed.frames import map_concurrently
from tieout.sources.csv_files import read_csv, read_csv_inferred, write_csv
from tieout.sources.schemas import (
    ALL_TABLES,
    LABELS_TABLE,
    SCHEMAS,
    SOURCE_TABLES,
    check_schema,
)
from tieout.sources.staging import Tables, stage_tables


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Return the path of a table within a folder."""
    return join_path(folder, f"{table}.{fmt}")


def read_tables(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] | None = None,
    fmt: str = "parquet",
    *,
    infer_types: bool = False,
    labels_name: str = LABELS_TABLE,
) -> dict[str, DataFrame]:
    """Read raw tables by name, defaulting to all source tables plus the labels if present.

    Unless ``infer_types`` is set, CSV is read with the canonical schemas, and non-canonical exports
    as strings. Parquet and ORC use their embedded schemas, so staging detects a missing column
    instead of reading nulls. Labels are maintained manually; ``labels_name`` is their file stem.
    """
    fs = FileSystem(spark, folder)
    labels_path = table_path(folder, labels_name, fmt)
    if tables is None:
        tables = ALL_TABLES if fs.exists(labels_path) else SOURCE_TABLES
    paths = {
        t: labels_path if t == LABELS_TABLE else table_path(folder, t, fmt)
        for t in tables
    }
    missing = [table for table, path in paths.items() if not fs.exists(path)]
    if missing:
        raise FileNotFoundError(
            f"{folder} holds no {fmt} files for {', '.join(missing)}"
        )

    def read_table(table: str) -> DataFrame:
        path = paths[table]
        if fmt != "csv":
            return spark.read.load(path, format=fmt)
        if infer_types:
            return read_csv_inferred(spark, path, like=SCHEMAS.get(table))
        return read_csv(spark, path, SCHEMAS.get(table))

    return map_concurrently(spark, read_table, paths)


def read_staged(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read and stage the named Parquet tables."""
    return stage_tables(read_tables(spark, folder, tables))


def read_staged_list(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Return ``read_staged`` as a list in the requested order, for unpacking into an operator."""
    return list(read_staged(spark, folder, tables).values())


def read_staged_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read and stage a single Parquet table."""
    return read_staged(spark, folder, [table])[table]


def to_export_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a raw or staged table to the column order and types of the export schema."""
    check_schema(df, table)
    return df.selectExpr(
        *(
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in SCHEMAS[table]
        )
    )


def write_tables(
    spark: SparkSession, tables: Tables, folder: str, fmt: str = "parquet"
) -> None:
    """Export raw or staged tables with the canonical column order and types.

    An existing export is never overwritten; the write fails instead.
    """

    def write_table(table: str) -> None:
        df = to_export_schema(tables[table], table)
        path = table_path(folder, table, fmt)
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.save(path, format=fmt)

    map_concurrently(spark, write_table, tables)
