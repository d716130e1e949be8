-- Per symbol, the newest 50 ticks of the last 7 days to the history's newest event time, numbered oldest first.
WITH t AS (
  SELECT id, symbol, CAST(price AS DOUBLE) AS price, volume, CAST("timestamp" AS TIMESTAMP) AS ts FROM tick_history
), a AS (SELECT max(ts) AS as_of FROM t),
r AS (
  SELECT t.*, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, id DESC) AS rn
  FROM t, a WHERE ts >= a.as_of - INTERVAL 7 DAY
), k AS (SELECT *, count(*) OVER (PARTITION BY symbol) AS n FROM r WHERE rn <= 50)
SELECT symbol, CAST(n - rn + 1 AS INTEGER) AS point, id, ts, price, volume FROM k
