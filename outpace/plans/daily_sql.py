"""DuckDB statements that state what the daily jobs return, over the landed tables
registered as views ``bar_updates``, ``index_bars`` and ``index_lists``.

Tests run them and compare with the Spark jobs. The exponential averages are
written as a recursive query, the direct form of the recursion.
"""

# Feed records with clean symbols; benchmark rows come from the index feed.
_RECORDS = r"""
rec AS (
  SELECT update_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, session_date,
         open, high, low, close, volume, dividends, stock_splits, source, received_at
  FROM bar_updates WHERE upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) <> '^BRX'
  UNION ALL
  SELECT update_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, session_date,
         open, high, low, close, volume, dividends, stock_splits, source, received_at
  FROM index_bars)"""

_CURRENT = r"""
cb AS (
  SELECT symbol, session_date AS date, open, high, low, close, volume, dividends, stock_splits,
         update_id, received_at
  FROM rec
  WHERE isodow(session_date) <= 5
    AND open IS NOT NULL AND NOT isnan(open) AND close IS NOT NULL AND NOT isnan(close)
    AND open > 0 AND close > 0 AND volume IS NOT NULL AND volume >= 0
    AND NOT coalesce(high < low, false)
  QUALIFY row_number() OVER (PARTITION BY symbol, session_date
                             ORDER BY received_at DESC, update_id DESC) = 1)"""

CURRENT_BARS_SQL = f"WITH {_RECORDS},{_CURRENT}\nSELECT * FROM cb"

_REASON = r"""
CASE WHEN isodow(session_date) > 5 THEN 'weekend_date'
     WHEN open IS NULL OR isnan(open) OR close IS NULL OR isnan(close) THEN 'missing_price'
     WHEN open <= 0 OR close <= 0 THEN 'bad_price'
     WHEN volume IS NULL THEN 'missing_volume'
     WHEN volume < 0 THEN 'bad_volume'
     WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'high_below_low' END"""

QUARANTINE_BAD_BARS_SQL = f"""WITH {_RECORDS},{_CURRENT},
bad AS (
  SELECT DISTINCT update_id, symbol, session_date AS date, source, received_at, {_REASON} AS reason
  FROM rec WHERE {_REASON} IS NOT NULL)
SELECT b.update_id, b.symbol, b.date, b.source, b.received_at, b.reason,
       coalesce(cb.received_at > b.received_at, false) AS superseded
FROM bad b LEFT JOIN cb ON cb.symbol = b.symbol AND cb.date = b.date"""

# Daily indicators over a bar set named ``bars`` (symbol, date, open, ..., stock_splits).
_INDICATORS = r"""
s AS (
  SELECT *, row_number() OVER w AS rn,
         lag(close, 1) OVER w AS c1, lag(close, 5) OVER w AS c5, lag(close, 10) OVER w AS c10,
         lag(volume, 5) OVER w AS v5, lead(open, 1) OVER w AS next_open,
         avg(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS a5,
         avg(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a10,
         stddev_samp(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sd5,
         max(close) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS high_52,
         min(close) OVER (w ROWS BETWEEN 51 PRECEDING AND CURRENT ROW) AS low_52
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY date)),
e(symbol, rn, ema_12, ema_26, macd_signal) AS (
  SELECT symbol, rn, close::DOUBLE, close::DOUBLE, 0.0::DOUBLE FROM s WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.rn,
         (1 - 2.0::DOUBLE / 13) * e.ema_12 + (2.0::DOUBLE / 13) * s.close,
         (1 - 2.0::DOUBLE / 27) * e.ema_26 + (2.0::DOUBLE / 27) * s.close,
         (1 - 2.0::DOUBLE / 10) * e.macd_signal
           + (2.0::DOUBLE / 10) * (((1 - 2.0::DOUBLE / 13) * e.ema_12 + (2.0::DOUBLE / 13) * s.close)
                                   - ((1 - 2.0::DOUBLE / 27) * e.ema_26 + (2.0::DOUBLE / 27) * s.close))
  FROM e JOIN s ON s.symbol = e.symbol AND s.rn = e.rn + 1),
bench AS (
  SELECT date, close / lag(close) OVER (ORDER BY date) - 1 AS benchmark_return
  FROM bars WHERE symbol = '^BRX'),
d AS (
  SELECT s.symbol, s.date, s.open, s.high, s.low, s.close, s.volume, s.dividends, s.stock_splits,
         (s.close / s.c5 - 1) * 100 AS weekly_pct_change,
         CASE WHEN s.rn >= 5 THEN s.a5 END AS ma_5,
         CASE WHEN s.rn >= 10 THEN s.a10 END AS ma_10,
         s.close / s.c1 - 1 AS daily_return,
         bench.benchmark_return,
         CASE WHEN s.close / s.c1 - 1 > bench.benchmark_return THEN 1 ELSE 0 END AS beat_benchmark,
         s.close - s.c5 AS momentum_5,
         CASE WHEN s.v5 = 0 AND s.volume > 0 THEN 'Infinity'::DOUBLE
              WHEN s.v5 = 0 THEN NULL ELSE s.volume / s.v5 - 1 END AS volume_change_5,
         CASE WHEN s.rn >= 5 THEN s.sd5 END AS volatility_5,
         CASE WHEN s.volume = 0 THEN 'Infinity'::DOUBLE ELSE s.close / s.volume END AS price_to_volume,
         e.ema_12, e.ema_26, e.ema_12 - e.ema_26 AS macd, e.macd_signal,
         (s.close / s.c10 - 1) * 100 AS roc_10,
         s.high_52, s.low_52,
         (s.close - s.high_52) / s.high_52 * 100 AS pct_from_high,
         (s.close - s.low_52) / s.low_52 * 100 AS pct_from_low,
         s.next_open, s.rn
  FROM s JOIN e ON e.symbol = s.symbol AND e.rn = s.rn
  LEFT JOIN bench ON bench.date = s.date),
daily AS (
  SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits,
         weekly_pct_change, ma_5, ma_10, daily_return, benchmark_return, beat_benchmark,
         CASE WHEN rn >= 5 THEN CAST(sum(beat_benchmark) OVER (PARTITION BY symbol ORDER BY date
              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS INTEGER) END AS beat_count_5,
         momentum_5, volume_change_5, volatility_5, price_to_volume, ema_12, ema_26, macd,
         macd_signal, roc_10, high_52, low_52, pct_from_high, pct_from_low, next_open
  FROM d)"""

_CURRENT_AS_BARS = """
bars AS (SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits FROM cb)"""

DAILY_INDICATOR_PANEL_SQL = f"WITH RECURSIVE {_RECORDS},{_CURRENT},{_CURRENT_AS_BARS},{_INDICATORS}\nSELECT * FROM daily"


def _daily_view(columns: str) -> str:
    return f"WITH RECURSIVE {_RECORDS},{_CURRENT},{_CURRENT_AS_BARS},{_INDICATORS}\nSELECT {columns} FROM daily"


DAILY_RETURNS_SQL = _daily_view("symbol, date, close, daily_return")
BENCHMARK_RELATIVE_RETURNS_SQL = _daily_view(
    "symbol, date, daily_return, benchmark_return, beat_benchmark, beat_count_5"
)
MOVING_AVERAGES_SQL = _daily_view("symbol, date, ma_5, ma_10")
MOMENTUM_ROC_SQL = _daily_view("symbol, date, weekly_pct_change, momentum_5, roc_10")
VOLUME_INDICATORS_SQL = _daily_view("symbol, date, volume_change_5, price_to_volume")
ROLLING_VOLATILITY_SQL = _daily_view("symbol, date, volatility_5")
EMA_MACD_SQL = _daily_view("symbol, date, ema_12, ema_26, macd, macd_signal")
ROLLING_HIGH_LOW_SQL = _daily_view("symbol, date, high_52, low_52, pct_from_high, pct_from_low")

BENCHMARK_SERIES_SQL = f"""WITH {_RECORDS},{_CURRENT}
SELECT date, close, close / lag(close) OVER (ORDER BY date) - 1 AS daily_return
FROM cb WHERE symbol = '^BRX'"""

# Clean (effective_date, symbol) membership rows.
_MEMBERS = r"""
mem AS (
  SELECT DISTINCT effective_date, upper(regexp_replace(t, '^\s+|\s+$', '', 'g')) AS symbol
  FROM (SELECT effective_date, unnest(string_split(tickers, ',')) AS t FROM index_lists)
  WHERE upper(regexp_replace(t, '^\s+|\s+$', '', 'g')) <> ''),
eff AS (
  SELECT effective_date, lead(effective_date) OVER (ORDER BY effective_date) AS valid_to
  FROM (SELECT DISTINCT effective_date FROM index_lists))"""

MEMBERSHIP_SNAPSHOTS_SQL = f"""WITH {_MEMBERS}
SELECT mem.effective_date, mem.symbol, eff.valid_to FROM mem JOIN eff USING (effective_date)"""

UNIVERSE_AS_OF_SQL = f"""WITH {_MEMBERS}
SELECT symbol, effective_date AS snapshot_date FROM mem
WHERE effective_date = (SELECT max(effective_date) FROM index_lists WHERE effective_date <= DATE '2023-12-30')"""

UNIVERSE_HISTORY_SQL = f"""WITH {_RECORDS},{_CURRENT},{_MEMBERS},
days AS (SELECT DISTINCT date FROM cb)
SELECT days.date, mem.symbol, mem.effective_date AS snapshot_date
FROM days JOIN eff ON eff.effective_date <= days.date
                  AND (eff.valid_to IS NULL OR days.date < eff.valid_to)
JOIN mem ON mem.effective_date = eff.effective_date"""

POINT_IN_TIME_BARS_SQL = f"""WITH {_RECORDS},{_CURRENT},{_MEMBERS}
SELECT cb.symbol, cb.date, cb.open, cb.high, cb.low, cb.close, cb.volume, cb.dividends, cb.stock_splits
FROM cb JOIN eff ON eff.effective_date <= cb.date AND (eff.valid_to IS NULL OR cb.date < eff.valid_to)
JOIN mem ON mem.effective_date = eff.effective_date AND mem.symbol = cb.symbol
WHERE cb.symbol <> '^BRX'
UNION ALL
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits FROM cb WHERE symbol = '^BRX'"""

# Loaded bars: members in force on the end date plus the benchmark, 2021-01-01 <= date < 2023-12-30.
_LOADED = """
uni AS (SELECT symbol FROM mem
        WHERE effective_date = (SELECT max(effective_date) FROM index_lists
                                WHERE effective_date <= DATE '2023-12-30')),
loaded AS (
  SELECT date, open, high, low, close, volume, dividends, stock_splits, symbol FROM cb
  WHERE date >= DATE '2021-01-01' AND date < DATE '2023-12-30'
    AND (symbol = '^BRX' OR symbol IN (SELECT symbol FROM uni)))"""

LOAD_DAILY_BARS_SQL = f"WITH {_RECORDS},{_CURRENT},{_MEMBERS},{_LOADED}\nSELECT * FROM loaded"

INGEST_STATUS_REPORT_SQL = f"""WITH {_RECORDS},{_CURRENT},{_MEMBERS},{_LOADED},
syms AS (SELECT symbol FROM uni UNION SELECT '^BRX'),
cnt AS (SELECT symbol, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
        FROM loaded GROUP BY symbol),
bad AS (SELECT symbol, count(DISTINCT update_id) AS rejected FROM rec
        WHERE {_REASON} IS NOT NULL AND session_date >= DATE '2021-01-01' AND session_date < DATE '2023-12-30'
        GROUP BY symbol)
SELECT syms.symbol, CASE WHEN coalesce(cnt.bars, 0) > 0 THEN 'loaded' ELSE 'no_data' END AS status,
       coalesce(cnt.bars, 0) AS bars, cnt.first_date, cnt.last_date, coalesce(bad.rejected, 0) AS rejected
FROM syms LEFT JOIN cnt USING (symbol) LEFT JOIN bad USING (symbol)"""

DIVIDEND_ADJUSTED_BARS_SQL = f"""WITH {_RECORDS},{_CURRENT},
f AS (
  SELECT *, CASE WHEN dividends > 0 AND NOT isnan(dividends) AND dividends < lag(close) OVER w
                 THEN 1 - dividends / lag(close) OVER w ELSE 1 END AS factor
  FROM cb WINDOW w AS (PARTITION BY symbol ORDER BY date)),
a AS (
  SELECT *, coalesce(product(factor) OVER (PARTITION BY symbol ORDER BY date DESC
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS adjustment
  FROM f)
SELECT symbol, date, open * adjustment AS open, high * adjustment AS high, low * adjustment AS low,
       close * adjustment AS close, volume, adjustment FROM a"""

# Counts the missing sessions themselves instead of subtracting their numbers.
SESSION_GAPS_SQL = f"""WITH {_RECORDS},{_CURRENT},
days AS (SELECT DISTINCT date FROM cb),
p AS (SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS previous_date FROM cb)
SELECT p.symbol, p.date, p.previous_date, count(*) AS missing_sessions,
       count(*) FILTER (isodow(days.date) = 5) AS missing_fridays
FROM p JOIN days ON days.date > p.previous_date AND days.date < p.date
GROUP BY ALL"""

LATE_OR_REVISED_BARS_SQL = f"""WITH {_RECORDS},{_CURRENT},
all_valid AS (SELECT rec.* FROM rec WHERE {_REASON} IS NULL),
known AS (
  SELECT * FROM all_valid
  WHERE received_at < session_date + CAST(8 - isodow(session_date) AS INTEGER)
  QUALIFY row_number() OVER (PARTITION BY symbol, session_date ORDER BY received_at DESC, update_id DESC) = 1)
SELECT cb.symbol, cb.date, CASE WHEN k.symbol IS NULL THEN 'late' ELSE 'revised' END AS status,
       k.close AS known_close, cb.close, k.volume AS known_volume, cb.volume
FROM cb LEFT JOIN known k ON k.symbol = cb.symbol AND k.session_date = cb.date
WHERE k.symbol IS NULL OR (k.open, k.high, k.low, k.close, k.volume, k.dividends, k.stock_splits)
  IS DISTINCT FROM (cb.open, cb.high, cb.low, cb.close, cb.volume, cb.dividends, cb.stock_splits)"""

BAR_VERSIONS_SQL = f"""WITH {_RECORDS},
moments AS (
  SELECT *, (open, high, low, close, volume, dividends, stock_splits) AS bar FROM rec WHERE {_REASON} IS NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, session_date, received_at ORDER BY update_id DESC) = 1),
numbered AS (
  SELECT *, row_number() OVER w AS nth, lag(bar) OVER w AS before FROM moments
  WINDOW w AS (PARTITION BY symbol, session_date ORDER BY received_at)),
changes AS (SELECT * FROM numbered WHERE nth = 1 OR bar IS DISTINCT FROM before)
SELECT symbol, session_date AS date, row_number() OVER w AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, open, high, low, close, volume, dividends, stock_splits
FROM changes WINDOW w AS (PARTITION BY symbol, session_date ORDER BY received_at)"""
