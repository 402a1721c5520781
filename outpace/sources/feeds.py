"""Declared-schema readers for the landed feeds.

Each reader takes the folder that holds the landed tables (one Parquet
dataset per table) and never infers a schema, so a changed vendor file fails
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outpace.schema import FEED_SCHEMA, INDEX_LISTS_SCHEMA

BAR_FEED = "bar_updates"
INDEX_FEED = "index_bars"
INDEX_LISTS = "index_lists"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw member bar records, one row per delivered record."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, BAR_FEED))


def read_index_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw benchmark index bar records, same layout as the member feed."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, INDEX_FEED))


def read_index_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged index membership lists, one page per row."""
    return spark.read.schema(INDEX_LISTS_SCHEMA).parquet(table_path(data_dir, INDEX_LISTS))
