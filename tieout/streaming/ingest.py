"""Ingest the invoice feed into a table, deduplicated by invoice ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tieout.distributed.files import join_path
from tieout.functions.dates import calendar_diff, year_month
from tieout.functions.money import sum_or_zero
from tieout.sources.schemas import SCHEMAS
from tieout.sources.staging import Tables
from tieout.streaming.base import FileStreamJob
from tieout.streaming.deliveries import deduplicate_feed


class InvoiceIngest(FileStreamJob):
    """Appends each invoice ID exactly once, no matter how late a duplicate arrives."""

    name = "invoice_ingest"
    feeds = ("invoices",)

    def result(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["invoices"]).parquet(
            join_path(self.folder, self.name)
        )

    def _writer(self, feeds: Tables) -> DataStreamWriter:
        # The file sink's metadata log hides files written by incomplete batches.
        deduped_df = deduplicate_feed(feeds["invoices"], "invoice_id")
        return deduped_df.writeStream.format("parquet").option(
            "path", join_path(self.folder, self.name)
        )


def summarize_invoices_by_month(invoices_df: DataFrame) -> DataFrame:
    """Count and sum invoices per billing month, overall and for those issued in a later month."""
    is_late = calendar_diff("month", "period_month", "invoice_date") > 0
    billing_month = coalesce(year_month("period_month"), lit("unknown"))
    return invoices_df.groupBy(billing_month.alias("billing_month")).agg(
        count("*").alias("invoice_count"),
        sum_or_zero("amount").alias("amount_invoiced"),
        count_if(is_late).alias("late_invoices"),
        sum_or_zero(when(is_late, col("amount"))).alias("late_amount"),
    )
