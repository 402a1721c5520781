"""Headed CSV interchange that round-trips nulls, infinities and doubles exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INF = float("inf")


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = (
                F.when(c == F.lit(_INF), F.lit("inf"))
                .when(c == F.lit(-_INF), F.lit("-inf"))
                .when(F.isnan(c), F.lit("NaN"))
                .otherwise(c.cast("string"))
            )
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder of headed CSV parts: empty field for NULL, ``inf``/``-inf``, ISO dates."""
    (
        _as_text(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema (no inference); failures raise."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .option("nanValue", "NaN")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
