"""Weekly jobs: the labelled Friday panel, its screens and the model-ready rows.

``build_weekly_panel`` is the feature job. It runs the collection job, reads
the bars table it wrote, computes daily indicators, keeps Fridays, labels
next-week outperformance and writes two tables: the unscreened weekly panel
and the screened one. The screen and every later job read those files.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outpace.functions import last_friday
from outpace.models.estimators import assemble
from outpace.operators.cleaning import feature_scaling, holdout_split as holdout_op
from outpace.operators.cleaning import training_rows as training_op
from outpace.operators.evaluation import best_per_date, feature_auc as feature_auc_op
from outpace.operators.evaluation import feature_auc_approx as feature_auc_approx_op
from outpace.operators.evaluation import hit_rate
from outpace.operators.indicators import dealt_by_symbol
from outpace.operators.labels import weekly_panel
from outpace.operators.membership import point_in_time
from outpace.operators.outcomes import beat_count_outcomes
from outpace.operators.screening import DEFAULT_THRESHOLD, laggard_symbols as laggards_op
from outpace.operators.screening import screen_rows, screen_symbols
from outpace.plans import ingest
from outpace.schema import BENCHMARK_SYMBOL, CANDIDATE_FEATURES, WEEKLY_PANEL_COLUMNS, weekly_panel_schema
from outpace.session import committed, reuse_or_build, work_dir
from outpace.sources.csv_text import read_csv, write_csv
from outpace.sources.feeds import BAR_FEED, INDEX_FEED, INDEX_LISTS, read_index_lists, table_path
from outpace.sources.tables import materialize

FEED_TABLES = [BAR_FEED, INDEX_FEED, INDEX_LISTS]
DEFAULT_CUTOFF = "2023-06-23"
DEFAULT_AS_OF = "2023-12-30"


@dataclass
class WeeklyTables:
    unscreened: DataFrame
    screened: DataFrame
    bars: DataFrame
    root: str


def build_weekly_tables(
    spark: SparkSession,
    data_dir: str,
    start: str = ingest.DEFAULT_START,
    end: str = ingest.DEFAULT_END,
    threshold: int = DEFAULT_THRESHOLD,
    out: str | None = None,
) -> WeeklyTables:
    """Run collection and the feature job; write and return both weekly tables.

    Without ``out``, a session reuses the tables it already wrote for the same
    parameters and unchanged input files.
    """

    def build(root: str) -> None:
        ingest.load_daily_bars(spark, data_dir, start, end, out=f"{root}/load")
        bars = spark.read.parquet(f"{root}/load/bars")
        unscreened = materialize(weekly_panel(dealt_by_symbol(bars), benchmark_bars=bars), f"{root}/weekly_unscreened")
        materialize(screen_symbols(unscreened, threshold), f"{root}/weekly_panel")

    if out is None:
        out = reuse_or_build(
            spark, "weekly", (start, end, threshold), [table_path(data_dir, t) for t in FEED_TABLES], build
        )
    else:
        build(out)
    read = spark.read.parquet
    return WeeklyTables(read(f"{out}/weekly_unscreened"), read(f"{out}/weekly_panel"), read(f"{out}/load/bars"), out)


def build_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screened weekly panel of the default collection range."""
    return build_weekly_tables(spark, data_dir).screened.select(*WEEKLY_PANEL_COLUMNS)


def weekly_panel_unscreened(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly panel before the latest-date screen."""
    return build_weekly_tables(spark, data_dir).unscreened.select(*WEEKLY_PANEL_COLUMNS)


def weekly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-week label of every Friday bar of every symbol in the feed, members or not."""
    bars = ingest.current_bars_table(spark, data_dir)
    return weekly_panel(dealt_by_symbol(bars), benchmark_bars=bars).select(
        "symbol", "date", "next_open", "forward_return", "benchmark_forward_return", "label", "label_known"
    )


def point_in_time_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly panel from bars dated while the symbol was an index member (no screen)."""
    out = work_dir(spark, "pit_weekly")
    bars = ingest.current_bars_table(spark, data_dir, f"{out}/current_bars")
    pit = materialize(point_in_time(bars, read_index_lists(spark, data_dir)), f"{out}/pit_bars")
    return materialize(weekly_panel(dealt_by_symbol(pit), benchmark_bars=pit), f"{out}/weekly").select(*WEEKLY_PANEL_COLUMNS)


def laggard_symbols(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Symbols the latest-date screen removes."""
    return laggards_op(build_weekly_tables(spark, data_dir).unscreened, threshold)


def screened_weekly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per surviving symbol, each Friday's outcome against the benchmark the next week."""
    return build_weekly_tables(spark, data_dir).screened.select(
        "symbol", "date", "beat_count_5", "forward_return", "benchmark_forward_return", "label", "label_known"
    )


def screen_rows_documented(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Row-level screen: weekly rows whose own beat count is at least ``min_count``."""
    return screen_rows(build_weekly_tables(spark, data_dir).unscreened, min_count).select(*WEEKLY_PANEL_COLUMNS)


def export_panel_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the weekly panel as headed CSV and return it read back with its declared schema."""
    tables = build_weekly_tables(spark, data_dir)
    path = out or f"{tables.root}/weekly_panel_csv"
    write_csv(tables.screened.select(*WEEKLY_PANEL_COLUMNS), path)
    return read_csv(spark, path, weekly_panel_schema())


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows of the screened panel, written next to it (once per weekly build)."""
    tables = build_weekly_tables(spark, data_dir)
    return training_of(tables)


def training_of(tables: WeeklyTables) -> DataFrame:
    path = f"{tables.root}/training_rows"
    spark = tables.screened.sparkSession
    if committed(spark, path):
        return spark.read.parquet(path)
    return materialize(training_op(tables.screened), path)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_table(spark, data_dir)


def standardize_features(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Per-feature mean, population standard deviation and scale over rows before ``cutoff``."""
    rows = training_table(spark, data_dir)
    return feature_scaling(rows.filter(F.col("date") < F.lit(cutoff).cast("date")))


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """Seeded 80/20 train/test tag of every model-ready row."""
    return holdout_op(training_table(spark, data_dir), seed, test_size).select("symbol", "date", "split")


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each candidate feature as a score, over rows with a known label."""
    rows = training_table(spark, data_dir).filter(F.col("label_known"))
    return feature_auc_op(rows, CANDIDATE_FEATURES)


def feature_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each candidate feature from quantile sketches, within 0.01 of the exact value."""
    rows = training_table(spark, data_dir).filter(F.col("label_known"))
    return feature_auc_approx_op(rows, CANDIDATE_FEATURES)


def top_pick_per_friday(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Each Friday's highest ten-row rate of change from ``cutoff`` on, ties kept."""
    rows = training_table(spark, data_dir).filter(F.col("date") >= F.lit(cutoff).cast("date"))
    picks = best_per_date(rows.withColumn("score", F.col("roc_10")), "score")
    return picks.select("date", "symbol", "score", "label", "label_known")


def weekly_hit_rate(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Known-outcome picks, wins and their ratio for the rule-based weekly pick."""
    return hit_rate(top_pick_per_friday(spark, data_dir, cutoff))


def weekly_candidates(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Model-ready rows on the latest Friday on or before ``as_of``."""
    rows = training_table(spark, data_dir)
    cutoff = last_friday(F.lit(as_of).cast("date"))
    return rows.filter(F.col("date") == cutoff).select(
        "symbol", "date", "close", "beat_count_5", "roc_10", "label", "label_known"
    )


def weekly_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Friday: screened symbols with a known outcome, how many beat the benchmark, and the share.

    The share is what a random pick among the candidates would have won, the
    baseline any pick rule must beat.
    """
    panel = build_weekly_tables(spark, data_dir).screened
    return (
        panel.filter(F.col("label_known"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("candidates"), F.sum("label").cast("bigint").alias("winners"))
        .withColumn("base_rate", F.col("winners") / F.col("candidates"))
    )


def outcomes_by_beat_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often members went on to beat the benchmark at each five-day beat count."""
    panel = point_in_time_weekly_panel(spark, data_dir)
    return beat_count_outcomes(panel.filter(F.col("symbol") != BENCHMARK_SYMBOL))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of every candidate feature by calendar quarter."""
    rows = training_table(spark, data_dir).withColumn("quarter", F.trunc("date", "quarter"))
    values = [F.struct(F.avg(f).alias("mean"), F.stddev_pop(f).alias("stddev"), F.lit(f).alias("feature")) for f in CANDIDATE_FEATURES]
    by_quarter = rows.groupBy("quarter").agg(F.count(F.lit(1)).alias("rows"), F.array(*values).alias("values"))
    return by_quarter.select("quarter", "rows", F.inline("values")).select("quarter", "feature", "rows", "mean", "stddev")


def feature_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every pair of candidate features; null where one of them has a single value."""
    names = sorted(CANDIDATE_FEATURES)
    rows = assemble(training_table(spark, data_dir), names, "values").select("values")
    found = None
    if rows.limit(2).count() == 2:
        found = Correlation.corr(rows, "values", "spearman").first()[0].toArray()
    pairs = []
    for i, j in itertools.combinations(range(len(names)), 2):
        known = found is not None and not math.isnan(found[i, j])
        pairs.append((names[i], names[j], min(max(float(found[i, j]), -1.0), 1.0) if known else None))
    return spark.createDataFrame(pairs, "feature_a string, feature_b string, correlation double")
