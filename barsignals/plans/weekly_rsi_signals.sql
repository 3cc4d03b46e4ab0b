-- Weekly bars of D with the 14-period smoothed RSI and its signal, as a
-- recursive CTE over the daily rows in daily_in (D, or a window of it).
-- Defines weekly, steps, rec, rsi and rsi_signals.
weekly AS (
  SELECT ticker, CAST(date_trunc('week', date) AS DATE) + 6 AS week_start,
         arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, date) AS close, CAST(sum(volume) AS BIGINT) AS volume
  FROM daily_in GROUP BY 1, 2
),
steps AS MATERIALIZED (
  SELECT *, row_number() OVER o AS n, CAST(close AS DOUBLE) - lag(CAST(close AS DOUBLE)) OVER o AS delta
  FROM weekly WINDOW o AS (PARTITION BY ticker ORDER BY week_start)
),
rec AS (
  SELECT ticker, week_start, n, CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS l FROM steps WHERE n = 1
  UNION ALL
  SELECT s.ticker, s.week_start, s.n,
         (1 - 1 / CAST(14 AS DOUBLE)) * r.g + (1 / CAST(14 AS DOUBLE)) * greatest(s.delta, 0),
         (1 - 1 / CAST(14 AS DOUBLE)) * r.l + (1 / CAST(14 AS DOUBLE)) * greatest(-s.delta, 0)
  FROM rec r JOIN steps s ON s.ticker = r.ticker AND s.n = r.n + 1
),
rsi AS (
  SELECT s.ticker, s.week_start, s.week_start AS week_end, s.open, s.high, s.low, s.close,
         s.volume, s.delta,
         CASE WHEN s.n = 1 THEN 0 ELSE greatest(s.delta, 0) END AS gain,
         CASE WHEN s.n = 1 THEN 0 ELSE greatest(-s.delta, 0) END AS loss,
         r.g AS avg_gain, r.l AS avg_loss,
         100 - 100 / (1 + r.g / CASE WHEN r.l = 0 THEN CAST(1e-10 AS DOUBLE) ELSE r.l END) AS rsi_raw
  FROM steps s JOIN rec r USING (ticker, week_start)
),
rsi_signals AS (
  SELECT ticker, week_start, week_end, open, high, low, close, volume,
         CAST(CAST(rsi_raw AS VARCHAR) AS DECIMAL(5,2)) AS rsi,
         CASE WHEN rsi_raw < 37 THEN 'BUY' WHEN rsi_raw > 77 THEN 'SELL' ELSE 'NEUTRAL' END AS signal
  FROM rsi
)
