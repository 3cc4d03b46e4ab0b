-- D: one accepted bar per (ticker, date) in [2020-01-01, 2025-01-01), the
-- latest fetch winning (then larger batch id, close, volume).  Continues the
-- CTE list of candidate_bars.sql; defines d (created_at omitted).
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY fetched_at DESC, batch_id DESC, close DESC,
                                        volume DESC) AS rn
  FROM validated
  WHERE accepted AND date >= DATE '2020-01-01' AND date < DATE '2025-01-01'
),
d AS (
  SELECT ticker, date, open, high, low, close, volume FROM ranked WHERE rn = 1
)
