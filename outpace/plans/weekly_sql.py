"""DuckDB statements that state what the weekly jobs return (tables registered as views)."""

from outpace.plans.daily_sql import _CURRENT, _INDICATORS, _LOADED, _MEMBERS, _RECORDS
from outpace.schema import CANDIDATE_FEATURES, WEEKLY_PANEL_COLUMNS

_FROM_LOADED = """
bars AS (SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits FROM loaded)"""

_FROM_CURRENT = """
bars AS (SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits FROM cb)"""

_FROM_PIT = """
bars AS (
  SELECT cb.symbol, cb.date, cb.open, cb.high, cb.low, cb.close, cb.volume, cb.dividends, cb.stock_splits
  FROM cb JOIN eff ON eff.effective_date <= cb.date AND (eff.valid_to IS NULL OR cb.date < eff.valid_to)
  JOIN mem ON mem.effective_date = eff.effective_date AND mem.symbol = cb.symbol
  WHERE cb.symbol <> '^BRX'
  UNION ALL
  SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits FROM cb WHERE symbol = '^BRX')"""

# Friday rows, forward returns and labels over ``daily``.
_WEEKLY = """
fwd AS (
  SELECT *, (lead(close) OVER (PARTITION BY symbol ORDER BY date) - next_open) / next_open * 100 AS forward_return
  FROM daily WHERE isodow(date) = 5),
bfwd AS (SELECT date, forward_return AS bfr FROM fwd WHERE symbol = '^BRX'),
wk AS (
  SELECT fwd.*, 4 AS day_of_week, bfwd.bfr AS benchmark_forward_return,
         CASE WHEN fwd.forward_return > bfwd.bfr THEN 1 ELSE 0 END AS label,
         (fwd.forward_return IS NOT NULL AND bfwd.bfr IS NOT NULL) AS label_known
  FROM fwd LEFT JOIN bfwd USING (date)),
lag_syms AS (
  SELECT DISTINCT symbol FROM wk
  WHERE date = (SELECT max(date) FROM wk) AND beat_count_5 <= 3),
screened AS (SELECT * FROM wk WHERE symbol NOT IN (SELECT symbol FROM lag_syms))"""

_COLS = ", ".join(WEEKLY_PANEL_COLUMNS)
_FEATS = ", ".join(CANDIDATE_FEATURES)
_HEAD_LOADED = f"WITH RECURSIVE {_RECORDS},{_CURRENT},{_MEMBERS},{_LOADED},{_FROM_LOADED},{_INDICATORS},{_WEEKLY}"
_HEAD_PIT = f"WITH RECURSIVE {_RECORDS},{_CURRENT},{_MEMBERS},{_FROM_PIT},{_INDICATORS},{_WEEKLY}"

_TRAINING = """,
tr AS (
  SELECT symbol, date, {feats}, coalesce(label, 0) AS label, label_known FROM screened
  WHERE NOT coalesce(abs(volume_change_5) = 'Infinity'::DOUBLE, false)
    AND NOT coalesce(abs(price_to_volume) = 'Infinity'::DOUBLE, false)
    AND {complete})""".format(
    feats=_FEATS,
    complete=" AND ".join(f"{f} IS NOT NULL AND NOT isnan({f}::DOUBLE)" for f in CANDIDATE_FEATURES),
)

WEEKLY_PANEL_UNSCREENED_SQL = f"{_HEAD_LOADED}\nSELECT {_COLS} FROM wk"
BUILD_WEEKLY_PANEL_SQL = f"{_HEAD_LOADED}\nSELECT {_COLS} FROM screened"
EXPORT_PANEL_CSV_SQL = BUILD_WEEKLY_PANEL_SQL
SCREENED_WEEKLY_OUTCOMES_SQL = (
    f"{_HEAD_LOADED}\nSELECT symbol, date, beat_count_5, forward_return, benchmark_forward_return, label, label_known FROM screened"
)
SCREEN_ROWS_DOCUMENTED_SQL = f"{_HEAD_LOADED}\nSELECT {_COLS} FROM wk WHERE beat_count_5 >= 3"
LAGGARD_SYMBOLS_SQL = f"""{_HEAD_LOADED}
SELECT DISTINCT symbol, date AS latest_date, beat_count_5 FROM wk
WHERE date = (SELECT max(date) FROM wk) AND beat_count_5 <= 3"""

WEEKLY_LABELS_SQL = f"""WITH RECURSIVE {_RECORDS},{_CURRENT},{_FROM_CURRENT},{_INDICATORS},{_WEEKLY}
SELECT symbol, date, next_open, forward_return, benchmark_forward_return, label, label_known FROM wk"""

POINT_IN_TIME_WEEKLY_PANEL_SQL = f"""{_HEAD_PIT}
SELECT {_COLS} FROM wk"""

_HEAD_TRAINING = _HEAD_LOADED + _TRAINING

TRAINING_ROWS_SQL = f"{_HEAD_TRAINING}\nSELECT * FROM tr"

STANDARDIZE_FEATURES_SQL = f"""{_HEAD_TRAINING},
fit AS (SELECT * FROM tr WHERE date < DATE '2023-06-23'),
long AS (UNPIVOT (SELECT {", ".join(f"{f}::DOUBLE AS {f}" for f in CANDIDATE_FEATURES)} FROM fit)
         ON {_FEATS} INTO NAME feature VALUE x)
SELECT feature, avg(x) AS mean, stddev_pop(x) AS stddev,
       CASE WHEN stddev_pop(x) > 0 THEN stddev_pop(x) ELSE 1.0 END AS scale
FROM long GROUP BY feature"""

FEATURE_AUC_SQL = f"""{_HEAD_TRAINING},
long AS (UNPIVOT (SELECT label, {", ".join(f"{f}::DOUBLE AS {f}" for f in CANDIDATE_FEATURES)} FROM tr WHERE label_known)
         ON {_FEATS} INTO NAME feature VALUE x),
rk AS (SELECT feature, label,
              rank() OVER (PARTITION BY feature ORDER BY x)
              + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS r
       FROM long)
SELECT feature,
       CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
         (sum(CASE WHEN label = 1 THEN r ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
         / (sum(label)::DOUBLE * sum(1 - label)::DOUBLE) END AS auc,
       sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives
FROM rk GROUP BY feature"""

_PICKS = """,
sc AS (SELECT * FROM tr WHERE date >= DATE '2023-06-23'),
picks AS (
  SELECT date, symbol, roc_10 AS score, label, label_known FROM sc
  WHERE roc_10 = (SELECT max(roc_10) FROM sc s2 WHERE s2.date = sc.date))"""

TOP_PICK_PER_FRIDAY_SQL = f"{_HEAD_TRAINING}{_PICKS}\nSELECT * FROM picks"

WEEKLY_HIT_RATE_SQL = f"""{_HEAD_TRAINING}{_PICKS}
SELECT count(*)::BIGINT AS picks, coalesce(sum(label), 0)::BIGINT AS wins,
       CASE WHEN count(*) > 0 THEN sum(label) / count(*) END AS hit_rate
FROM picks WHERE label_known"""

WEEKLY_CANDIDATES_SQL = f"""{_HEAD_TRAINING}
SELECT symbol, date, close, beat_count_5, roc_10, label, label_known FROM tr
WHERE date = DATE '2023-12-30' - CAST((isodow(DATE '2023-12-30') + 2) % 7 AS INTEGER)"""

WEEKLY_BASE_RATE_SQL = f"""{_HEAD_LOADED}
SELECT date, count(*)::BIGINT AS candidates, sum(label)::BIGINT AS winners, sum(label) / count(*) AS base_rate
FROM screened WHERE label_known GROUP BY date"""

OUTCOMES_BY_BEAT_COUNT_SQL = f"""{_HEAD_PIT},
o AS (SELECT * FROM wk WHERE symbol <> '^BRX' AND label_known AND beat_count_5 IS NOT NULL)
SELECT c.beat_count_5, count(*) FILTER (o.beat_count_5 = c.beat_count_5) AS rows,
       count(*) FILTER (o.beat_count_5 = c.beat_count_5 AND o.label = 1) AS wins,
       avg(o.label) FILTER (o.beat_count_5 = c.beat_count_5) AS win_rate,
       avg(o.forward_return - o.benchmark_forward_return) FILTER (o.beat_count_5 = c.beat_count_5) AS mean_excess,
       count(*) AS kept_rows, avg(o.label) AS kept_win_rate
FROM (SELECT DISTINCT beat_count_5 FROM o) c JOIN o ON o.beat_count_5 >= c.beat_count_5 GROUP BY c.beat_count_5"""

FEATURE_DRIFT_SQL = f"""{_HEAD_LOADED}{_TRAINING}
""" + " UNION ALL ".join(
    f"SELECT CAST(date_trunc('quarter', date) AS DATE) AS quarter, '{f}' AS feature, count(*) AS rows, avg({f}) AS mean, stddev_pop({f}) AS stddev FROM tr GROUP BY 1"
    for f in CANDIDATE_FEATURES
)
