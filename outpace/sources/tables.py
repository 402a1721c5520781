"""Result tables: Parquet writes that cut lineage, and dated result folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Later stages then read a file-backed table: lineage is cut, a lost
    executor recomputes from the files, and filters push into the scan.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def write_dated(df: DataFrame, root: str, date_col: str = "as_of") -> None:
    """Write results partitioned by ``date_col``; a rerun replaces only the dates it holds."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(root)
