-- Live snapshot: latest quote per symbol at the history's newest event time, younger than 2 hours.
WITH t AS (
  SELECT symbol, id, CAST(price AS DOUBLE) AS price, CAST(change AS DOUBLE) AS change,
         CAST(change_percent AS DOUBLE) AS change_percent, volume, CAST("timestamp" AS TIMESTAMP) AS ts
  FROM tick_history
), a AS (SELECT max(ts) AS as_of FROM t),
r AS (
  SELECT t.*, a.as_of, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, id DESC) AS rn
  FROM t, a WHERE ts <= a.as_of
)
SELECT symbol, id, price, change, change_percent, volume, ts
FROM r WHERE rn = 1 AND ts > as_of - INTERVAL 300 SECOND
