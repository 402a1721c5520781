"""Jobs compared with the DuckDB statements of what they return, on the small and the odd tables."""

import os

import pytest

from oracle import assert_frames_match, duck
from outpace.plans import daily, daily_sql, weekly, weekly_sql

DAILY = [
    ("current_bars", ["symbol", "date"]),
    ("quarantine_bad_bars", ["update_id"]),
    ("benchmark_series", ["date"]),
    ("daily_indicator_panel", ["symbol", "date"]),
    ("membership_snapshots", ["effective_date", "symbol"]),
    ("universe_as_of", ["symbol"]),
    ("universe_history", ["date", "symbol"]),
    ("point_in_time_bars", ["symbol", "date"]),
    ("load_daily_bars", ["symbol", "date"]),
    ("ingest_status_report", ["symbol"]),
    ("dividend_adjusted_bars", ["symbol", "date"]),
    ("session_gaps", ["symbol", "date"]),
    ("late_or_revised_bars", ["symbol", "date"]),
    ("bar_versions", ["symbol", "date", "version"]),
]
WEEKLY = [
    ("build_weekly_panel", ["symbol", "date"]),
    ("weekly_panel_unscreened", ["symbol", "date"]),
    ("weekly_labels", ["symbol", "date"]),
    ("point_in_time_weekly_panel", ["symbol", "date"]),
    ("laggard_symbols", ["symbol"]),
    ("screen_rows_documented", ["symbol", "date"]),
    ("export_panel_csv", ["symbol", "date"]),
    ("training_rows", ["symbol", "date"]),
    ("standardize_features", ["feature"]),
    ("top_pick_per_friday", ["date", "symbol"]),
    ("weekly_hit_rate", []),
    ("weekly_candidates", ["symbol", "date"]),
    ("weekly_base_rate", ["date"]),
    ("feature_drift", ["quarter", "feature"]),
    ("outcomes_by_beat_count", ["beat_count_5"]),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,key", DAILY)
def test_daily_job_matches_sql(spark, tables, name, key):
    got = getattr(daily, name)(spark, tables).toPandas()
    assert_frames_match(got, duck(tables, getattr(daily_sql, name.upper() + "_SQL")), key)


@pytest.mark.parametrize("name,key", WEEKLY)
def test_weekly_job_matches_sql(spark, tables, name, key):
    got = getattr(weekly, name)(spark, tables).toPandas()
    assert_frames_match(got, duck(tables, getattr(weekly_sql, name.upper() + "_SQL")), key)


def test_feature_auc_matches_pair_count(spark, tables):
    rows = weekly.training_rows(spark, tables).filter("label_known").toPandas()
    exact = {r.feature: r for r in weekly.feature_auc(spark, tables).collect()}
    approx = {r.feature: r for r in weekly.feature_auc_approx(spark, tables).collect()}
    pos = rows[rows.label == 1]
    neg = rows[rows.label == 0]
    for f, r in exact.items():
        p = pos[f].to_numpy(dtype=float)[:, None]
        n = neg[f].to_numpy(dtype=float)[None, :]
        want = ((p > n).sum() + 0.5 * (p == n).sum()) / (p.size * n.size)
        assert abs(r.auc - want) < 1e-12, f
        assert abs(approx[f].auc - want) <= 0.01, f
        assert (r.positives, r.negatives) == (len(pos), len(neg))
