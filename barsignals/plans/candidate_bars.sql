-- Candidate bars from the landed feed and both payload formats, validated.
-- DuckDB SQL over views bar_feed and vendor_payloads; used as an
-- independent statement of what the Spark ingest computes.  Defines the
-- CTEs feed, csv, json, candidates and validated (no trailing SELECT).
feed AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
         ticker AS raw_ticker, CAST(bar_ts AS DATE) AS date,
         open, high, low, close, adj_close, volume, batch_id, fetched_at
  FROM bar_feed
),
csv_docs AS (
  SELECT payload_id, batch_id, ticker, fetched_at,
         list_filter(list_transform(string_split(body, chr(10)),
                                    lambda l: regexp_replace(l, '\r$', '')),
                     lambda l: NOT regexp_matches(l, '^\s*$')) AS lines
  FROM vendor_payloads WHERE format = 'csv'
),
csv_lines AS (
  SELECT payload_id, batch_id, ticker, fetched_at,
         unnest(lines) AS line, generate_subscripts(lines, 1) AS i
  FROM csv_docs WHERE lines[1] = 'Date,Open,High,Low,Close,Adj Close,Volume'
),
csv AS (
  SELECT payload_id, CAST(i - 1 AS INTEGER) AS line_no,
         upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker,
         CAST(try_strptime(trim(string_split(line, ',')[1]), '%Y-%m-%d') AS DATE) AS date,
         TRY_CAST(trim(string_split(line, ',')[2]) AS DOUBLE) AS open,
         TRY_CAST(trim(string_split(line, ',')[3]) AS DOUBLE) AS high,
         TRY_CAST(trim(string_split(line, ',')[4]) AS DOUBLE) AS low,
         TRY_CAST(trim(string_split(line, ',')[5]) AS DOUBLE) AS close,
         TRY_CAST(trim(string_split(line, ',')[6]) AS DOUBLE) AS adj_close,
         TRY_CAST(trim(string_split(line, ',')[7]) AS DOUBLE) AS volume,
         batch_id, fetched_at
  FROM csv_lines WHERE i > 1
),
json_docs AS (
  SELECT payload_id, batch_id, fetched_at,
         from_json(body, '[{"ticker":"VARCHAR","date":"VARCHAR","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE","close":"DOUBLE","volume":"DOUBLE"}]') AS recs
  FROM vendor_payloads
  WHERE format = 'json' AND json_valid(body) AND json_type(body) = 'ARRAY'
),
json_elems AS (
  SELECT payload_id, batch_id, fetched_at,
         unnest(recs) AS r, generate_subscripts(recs, 1) AS i
  FROM json_docs
),
json AS (
  SELECT payload_id, CAST(i - 1 AS INTEGER) AS element_no,
         upper(regexp_replace(r.ticker, '^\s+|\s+$', '', 'g')) AS ticker,
         CAST(try_strptime(substr(r.date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         r.open AS open, r.high AS high, r.low AS low, r.close AS close, r.volume AS volume,
         batch_id, fetched_at
  FROM json_elems
),
candidates AS (
  SELECT 'feed' AS source, ticker, date, open, high, low, close, adj_close, volume,
         batch_id, fetched_at FROM feed
  UNION ALL
  SELECT 'json', ticker, date, open, high, low, close, CAST(NULL AS DOUBLE), volume,
         batch_id, fetched_at FROM json
  UNION ALL
  SELECT 'csv', c.ticker, c.date, c.open, c.high, c.low, c.close, c.adj_close, c.volume,
         c.batch_id, c.fetched_at
  FROM csv c
  WHERE NOT EXISTS (SELECT 1 FROM feed f WHERE f.batch_id = c.batch_id AND f.ticker = c.ticker)
),
checked AS (
  SELECT *,
    CASE
      WHEN ticker IS NULL OR length(ticker) = 0 OR length(ticker) > 10 THEN 'bad_ticker'
      WHEN date IS NULL THEN 'missing_date'
      WHEN open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL
           OR isnan(low) OR close IS NULL OR isnan(close) OR volume IS NULL OR isnan(volume)
        THEN 'missing_value'
      WHEN isinf(open) OR isinf(high) OR isinf(low) OR isinf(close) OR isinf(volume)
        THEN 'not_finite'
      WHEN coalesce(abs(TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(38,2))) >= 100000000, true)
        OR coalesce(abs(TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(38,2))) >= 100000000, true)
        OR coalesce(abs(TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(38,2))) >= 100000000, true)
        OR coalesce(abs(TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(38,2))) >= 100000000, true)
        THEN 'out_of_range'
    END AS reason
  FROM candidates
),
validated AS (
  SELECT source, ticker, date, batch_id, fetched_at, reason IS NULL AS accepted, reason,
         CASE WHEN reason IS NULL THEN CAST(CAST(open AS VARCHAR) AS DECIMAL(10,2)) END AS open,
         CASE WHEN reason IS NULL THEN CAST(CAST(high AS VARCHAR) AS DECIMAL(10,2)) END AS high,
         CASE WHEN reason IS NULL THEN CAST(CAST(low AS VARCHAR) AS DECIMAL(10,2)) END AS low,
         CASE WHEN reason IS NULL THEN CAST(CAST(close AS VARCHAR) AS DECIMAL(10,2)) END AS close,
         CASE WHEN reason IS NULL THEN CAST(trunc(volume) AS BIGINT) END AS volume
  FROM checked
)
