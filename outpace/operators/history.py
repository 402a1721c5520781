"""What bars went through: dividend adjustment, gaps, versions, and what was known in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outpace.schema import BAR_COLUMNS
from outpace.session import bounded_broadcast

_MICROS_PER_DAY = 86_400_000_000


def dividend_adjusted(bars: DataFrame) -> DataFrame:
    """Prices lowered by all later dividends of the symbol, so that returns include them.

    A dividend ``d`` after a close of ``p`` scales every earlier price by ``1 - d / p``. A symbol has one
    bar per session, which bounds its window.
    """
    paid, before = F.col("dividends"), F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    counts = (paid > 0) & ~F.isnan(paid) & (paid < before)
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = bars.withColumn("factor", F.when(counts, 1 - paid / before).otherwise(1.0))
    rows = rows.withColumn("adjustment", F.coalesce(F.product("factor").over(later), F.lit(1.0)))
    prices = [(F.col(c) * F.col("adjustment")).alias(c) for c in ("open", "high", "low", "close")]
    return rows.select("symbol", "date", *prices, "volume", "adjustment")


def session_gaps(bars: DataFrame) -> DataFrame:
    """Sessions on which a symbol has no bar although it has earlier and later ones, and how many are Fridays.

    Sessions are the dates on which any symbol has a bar. They are numbered once, so that the length of a
    gap is a difference of numbers.
    """
    # The calendar has one row per session: a single short window.
    days = Window.orderBy("date")
    friday = (F.weekday("date") == 4).cast("long")
    sessions = bars.select("date").distinct().select(
        "date", F.row_number().over(days).cast("long").alias("session"), friday.alias("friday"), F.sum(friday).over(days).alias("fridays")
    )
    rows = bars.select("symbol", "date").join(bounded_broadcast(sessions), "date")
    previous = F.lag(F.struct("date", "session", "fridays")).over(Window.partitionBy("symbol").orderBy("date"))
    rows = rows.withColumn("previous", previous).filter(F.col("session") - F.col("previous.session") > 1)
    return rows.select(
        "symbol",
        "date",
        F.col("previous.date").alias("previous_date"),
        (F.col("session") - F.col("previous.session") - 1).alias("missing_sessions"),
        (F.col("fridays") - F.col("friday") - F.col("previous.fridays")).alias("missing_fridays"),
    )


def _same(one: str, other: str) -> Column:
    """Equal bar values; null equals null and NaN equals NaN."""
    same = F.lit(True)
    for c in BAR_COLUMNS:
        same = same & F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}"))
    return same


def late_or_revised(valid: DataFrame) -> DataFrame:
    """Bars that were missing or different when the week's ranking was acted on.

    That is at 00:00 UTC on the first Monday after the bar's date. ``valid`` holds feed records; one
    grouped maximum finds the latest record before that deadline and the latest of all.
    """
    deadline = F.unix_date(F.next_day("session_date", "Mon")) * _MICROS_PER_DAY
    version = F.struct("received_at", "update_id", *BAR_COLUMNS)
    in_time = F.when(F.unix_micros("received_at") < deadline, version)
    both = valid.groupBy("symbol", F.col("session_date").alias("date")).agg(F.max(in_time).alias("known"), F.max(version).alias("now"))
    status = F.when(F.col("known").isNull(), "late").when(~_same("known", "now"), "revised")
    return both.withColumn("status", status).filter("status is not null").select(
        "symbol",
        "date",
        "status",
        F.col("known.close").alias("known_close"),
        F.col("now.close").alias("close"),
        F.col("known.volume").alias("known_volume"),
        F.col("now.volume").alias("volume"),
    )


def bar_versions(valid: DataFrame) -> DataFrame:
    """Every distinct state of each bar, from the record that brought it until the one that changed it.

    A record that repeats the values in force starts no version; values that return later do. Of records
    received at the same moment, the one with the largest update_id counts.
    """
    moment = F.max(F.struct("update_id", *BAR_COLUMNS)).alias("bar")
    states = valid.groupBy("symbol", F.col("session_date").alias("date"), "received_at").agg(moment)
    order = Window.partitionBy("symbol", "date").orderBy("received_at")
    states = states.withColumn("before", F.lag("bar").over(order)).filter(F.col("before").isNull() | ~_same("before", "bar"))
    return states.select(
        "symbol",
        "date",
        F.row_number().over(order).cast("long").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(order).alias("valid_to"),
        *(F.col(f"bar.{c}").alias(c) for c in BAR_COLUMNS),
    )
