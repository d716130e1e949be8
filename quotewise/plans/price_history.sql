-- Symbol 'mgx9' (upper-cased): ticks of the last 7 days to the history's newest event time, newest first, at most 1000.
WITH t AS (
  SELECT id, symbol, CAST(price AS DOUBLE) AS price, volume, CAST("timestamp" AS TIMESTAMP) AS ts,
         CAST(change AS DOUBLE) AS change, CAST(change_percent AS DOUBLE) AS change_percent,
         CAST(high AS DOUBLE) AS high, CAST(low AS DOUBLE) AS low, CAST(open AS DOUBLE) AS open,
         CAST(previous_close AS DOUBLE) AS previous_close
  FROM tick_history
), a AS (SELECT max(ts) AS as_of FROM t),
r AS (
  SELECT t.*, row_number() OVER (ORDER BY ts DESC, id DESC) AS rn
  FROM t, a WHERE symbol = upper('mgx9') AND ts >= a.as_of - INTERVAL 7 DAY
), k AS (SELECT * FROM r WHERE rn <= 1000)
SELECT CAST(rn AS INTEGER) AS position, id, symbol, price, volume, ts, change, change_percent, high, low, open,
       previous_close, count(*) OVER () AS total_records
FROM k
