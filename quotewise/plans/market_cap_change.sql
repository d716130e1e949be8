-- Shares outstanding times change, summed over live quotes (2 hour expiry); always one row.
WITH t AS (
  SELECT symbol, id, change, CAST("timestamp" AS TIMESTAMP) AS ts FROM tick_history
), a AS (SELECT max(ts) AS as_of FROM t),
r AS (
  SELECT t.*, a.as_of, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, id DESC) AS rn
  FROM t, a WHERE ts <= a.as_of
), f AS (SELECT * FROM r WHERE rn = 1 AND ts > as_of - INTERVAL 300 SECOND),
m AS (SELECT f.*, l.shares_outstanding FROM f LEFT JOIN listings l ON f.symbol = l.symbol)
SELECT CAST(coalesce(sum(CASE WHEN shares_outstanding IS NOT NULL AND change IS NOT NULL
                              THEN CAST(shares_outstanding AS DECIMAL(38,4)) * change END), 0) AS DOUBLE) AS market_cap_change,
       count(CASE WHEN shares_outstanding IS NOT NULL AND change IS NOT NULL THEN 1 END) AS symbols_counted,
       count(CASE WHEN shares_outstanding IS NULL OR change IS NULL THEN 1 END) AS symbols_missing
FROM m
