"""Column names, declared schemas and defaults shared by every module."""

from pyspark.sql import types as T

# Symbol of the benchmark index in the feeds.
BENCHMARK_SYMBOL = "^BRX"

# Bar values carried from the feed into every panel, in output order.
BAR_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]

# The twenty daily indicators, in panel column order.
INDICATOR_COLUMNS = [
    "weekly_pct_change",
    "ma_5",
    "ma_10",
    "daily_return",
    "benchmark_return",
    "beat_benchmark",
    "beat_count_5",
    "momentum_5",
    "volume_change_5",
    "volatility_5",
    "price_to_volume",
    "ema_12",
    "ema_26",
    "macd",
    "macd_signal",
    "roc_10",
    "high_52",
    "low_52",
    "pct_from_high",
    "pct_from_low",
]

# Model inputs: bar values plus indicators (27 columns).
CANDIDATE_FEATURES = BAR_COLUMNS + INDICATOR_COLUMNS

# Columns that may hold +/-infinity after a zero-volume session.
INFINITE_PRONE = ["volume_change_5", "price_to_volume"]

KEY = ["symbol", "date"]

DAILY_PANEL_COLUMNS = KEY + BAR_COLUMNS + INDICATOR_COLUMNS + ["next_open"]

LABEL_COLUMNS = ["day_of_week", "forward_return", "benchmark_forward_return", "label", "label_known"]

WEEKLY_PANEL_COLUMNS = DAILY_PANEL_COLUMNS + LABEL_COLUMNS

TRAINING_COLUMNS = KEY + CANDIDATE_FEATURES + ["label", "label_known"]

CURRENT_BAR_COLUMNS = KEY + BAR_COLUMNS + ["update_id", "received_at"]

LOADED_BAR_COLUMNS = ["date"] + BAR_COLUMNS + ["symbol"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("session_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INDEX_LISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("tickers", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

_INT_COLUMNS = {"beat_benchmark", "beat_count_5", "day_of_week", "label"}


def weekly_panel_schema() -> T.StructType:
    """Declared schema of the weekly panel, used to read it back from text."""
    fields = [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    for name in WEEKLY_PANEL_COLUMNS[2:]:
        if name == "volume":
            dtype = T.LongType()
        elif name in _INT_COLUMNS:
            dtype = T.IntegerType()
        elif name == "label_known":
            dtype = T.BooleanType()
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)
