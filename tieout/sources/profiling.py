"""Column profiles for verifying that a load or staging step did not lose or alter data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, when, zeroifnull
from pyspark.sql.types import DateType, DecimalType, StringType, StructField

from tieout.distributed.frames import literal_rows, union_by_name
from tieout.sources.staging import Tables


def profile_tables(tables: Tables) -> DataFrame:
    """Compute exact counts and a control total per column, scanning each canonical table once.

    The control total sums lengths for strings, days since the Unix epoch for dates and values for
    numbers.

    Returns:
        ``table_name, column_name, column_position, row_count, null_count, distinct_count,
        control_total``.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        stack_rows = []
        for position, field in enumerate(df.schema, start=1):
            stack_rows.append(f"{len(column_metadata)}, {_text_and_number_sql(field)}")
            column_metadata.append(
                {
                    "column_id": len(column_metadata),
                    "table_name": table,
                    "column_name": field.name,
                    "column_position": position,
                    "unit": Decimal(1).scaleb(-_scale(field)),
                }
            )
        unpivot_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_id, text, number)"
        unpivoted_dfs.append(df.selectExpr(unpivot_sql))

    measure = coalesce(length("text"), "number")
    value_count = col("count")
    stats_df = (
        union_by_name(unpivoted_dfs)
        .groupBy("column_id", "text", "number")
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(measure.isNull(), value_count)).alias("null_count"),
            count(measure).alias("distinct_count"),
            F.sum(measure.cast("decimal(19,0)") * value_count).alias("units"),
        )
    )
    metadata_df = literal_rows(
        stats_df.sparkSession,
        column_metadata,
        "column_id int, table_name string, column_name string, column_position int,"
        " unit decimal(7,6)",
    )
    return metadata_df.join(stats_df, "column_id", "left").select(
        "table_name",
        "column_name",
        "column_position",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        (zeroifnull("units") * col("unit"))
        .cast("decimal(38,6)")
        .alias("control_total"),
    )


def _text_and_number_sql(field: StructField) -> str:
    """Build SQL for a column as a (string, unscaled integer) pair, with the unused one null."""
    value = f"`{field.name}`"
    if isinstance(field.dataType, StringType):
        return f"{value}, CAST(NULL AS BIGINT)"
    if isinstance(field.dataType, DateType):
        value = f"unix_date({value})"
    elif _scale(field):
        value = f"{value} * {10 ** _scale(field)}"
    return f"CAST(NULL AS STRING), CAST({value} AS BIGINT)"


def _scale(field: StructField) -> int:
    return field.dataType.scale if isinstance(field.dataType, DecimalType) else 0
