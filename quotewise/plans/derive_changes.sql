-- Change columns from each symbol's prior stored price, exact, rounded half away from zero.
WITH t AS (
  SELECT id, symbol, CAST("timestamp" AS TIMESTAMP) AS ts, price,
         lag(price) OVER (PARTITION BY symbol ORDER BY "timestamp", id) AS prev
  FROM tick_history
), n AS (
  SELECT *, CAST(round(price * 10000) AS HUGEINT) AS p4, CAST(round(prev * 10000) AS HUGEINT) AS q4 FROM t
)
SELECT id, symbol, ts, CAST(price AS DOUBLE) AS price, CAST(prev AS DOUBLE) AS previous_close,
       CAST(round(price - prev, 2) AS DOUBLE) AS change,
       CASE WHEN q4 <> 0 THEN
         sign(p4 - q4) * sign(q4) * ((2 * abs(10000 * (p4 - q4)) + abs(q4)) // (2 * abs(q4))) / 100.0
       END AS change_percent
FROM n
