-- Stored ticks raising any anomaly flag, with the number of flags raised.
WITH t AS (
  SELECT id, symbol, CAST("timestamp" AS TIMESTAMP) AS ts, CAST(price AS DOUBLE) AS price,
         volume, CAST(change_percent AS DOUBLE) AS change_percent
  FROM tick_history
), w AS (
  SELECT *,
    avg(price) OVER (PARTITION BY symbol ORDER BY ts, id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS m100,
    stddev_samp(price) OVER (PARTITION BY symbol ORDER BY ts, id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS s100,
    avg(volume) OVER (PARTITION BY symbol ORDER BY ts, id ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS v20
  FROM t
), f AS (
  SELECT id, symbol, ts, price, volume, change_percent,
         coalesce(abs(price - m100) > 3 * s100 AND s100 > 0, false) AS price_anomaly,
         coalesce(volume > 5 * v20, false) AS volume_spike,
         coalesce(abs(change_percent) > 5, false) AS large_movement
  FROM w
)
SELECT *, CAST(CAST(price_anomaly AS INTEGER) + CAST(volume_spike AS INTEGER) + CAST(large_movement AS INTEGER) AS INTEGER) AS flag_count
FROM f
WHERE price_anomaly OR volume_spike OR large_movement
