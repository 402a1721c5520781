"""Batch upserts of the feed into the persistent bars table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.plans.ingest import feed
from outpace.schema import CURRENT_BAR_COLUMNS
from outpace.session import work_dir
from outpace.streaming.bars_table import BarsTable


def apply_in_batches(table: BarsTable, records: DataFrame, period: str = "year", order: str = "asc") -> None:
    """Split records by the ``period`` of ``received_at`` and upsert one period at a time, undated ones as a batch of their own.

    The periods are a short list (one per year of the feed's span); each
    upsert is a distributed job over that period's records.
    """
    received = F.col("received_at")
    begins = records.filter(received.isNotNull()).select(F.date_trunc(period, received).alias("p")).distinct().orderBy("p")
    starts = [r["p"] for r in begins.collect()]
    spans = [received >= F.lit(a) if b is None else (received >= F.lit(a)) & (received < F.lit(b)) for a, b in zip(starts, [*starts[1:], None])]
    spans.insert(0, received.isNull())
    for span in reversed(spans) if order == "desc" else spans:
        table.upsert(records.filter(span))


def merge_bar_updates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert the whole feed year by year, newest first; the order leaves no trace in the table."""
    table = BarsTable(spark, out or work_dir(spark, "bars_table"))
    records = feed(spark, data_dir)
    apply_in_batches(table, records, "year", "desc")
    return table.current().select(*CURRENT_BAR_COLUMNS)
