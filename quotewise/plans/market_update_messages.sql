-- The ranked live snapshot as market_update messages, sent at the history's newest event time.
WITH t AS (
  SELECT symbol, id, CAST(price AS DOUBLE) AS price, CAST(change AS DOUBLE) AS change,
         CAST(change_percent AS DOUBLE) AS change_percent, volume, CAST("timestamp" AS TIMESTAMP) AS ts
  FROM tick_history
), a AS (SELECT max(ts) AS as_of FROM t),
r AS (
  SELECT t.*, a.as_of, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, id DESC) AS rn
  FROM t, a WHERE ts <= a.as_of
), f AS (SELECT * FROM r WHERE rn = 1 AND ts > as_of - INTERVAL 300 SECOND)
SELECT 'market_update' AS type,
       CAST(row_number() OVER (ORDER BY change_percent DESC NULLS LAST, symbol) AS INTEGER) AS position,
       symbol, price, change, change_percent, volume, ts, count(*) OVER () AS total, as_of AS sent_at
FROM f
