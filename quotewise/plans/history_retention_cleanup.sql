-- Retention counts at the history's newest event time: ticks 30 days, bars 7 days, fired alerts 1 day.
WITH a AS (SELECT max(CAST("timestamp" AS TIMESTAMP)) AS as_of FROM tick_history),
ticks AS (SELECT CAST("timestamp" AS TIMESTAMP) AS ts FROM tick_history),
bars AS (SELECT DISTINCT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start FROM ticks),
k AS (
  SELECT alert_id, user_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         target_price, condition, CAST(created_at AS TIMESTAMP) AS created_at
  FROM alert_requests WHERE user_id IS NOT NULL
), rules AS (
  SELECT alert_id, user_id, symbol, target_price, condition, created_at,
         least(created_at + INTERVAL 24 HOUR,
               lead(created_at) OVER (PARTITION BY symbol, user_id ORDER BY created_at, alert_id)) AS alert_end
  FROM k WHERE symbol IS NOT NULL AND symbol <> ''
), q AS (
  SELECT id, symbol, CAST("timestamp" AS TIMESTAMP) AS ts, CAST(price AS DOUBLE) AS price,
         least(CAST("timestamp" AS TIMESTAMP) + INTERVAL 300 SECOND,
               lead(CAST("timestamp" AS TIMESTAMP)) OVER (PARTITION BY symbol ORDER BY "timestamp", id)) AS quote_end
  FROM tick_history
), hit AS (
  SELECT r.alert_id, greatest(q.ts, r.created_at) AS triggered_at,
         row_number() OVER (PARTITION BY r.alert_id ORDER BY q.ts, q.id) AS rn
  FROM rules r JOIN q
    ON r.symbol = q.symbol
   AND greatest(q.ts, r.created_at) < least(q.quote_end, r.alert_end)
   AND ((r.condition = 'above' AND q.price >= r.target_price) OR (r.condition = 'below' AND q.price <= r.target_price))
), trig AS (SELECT alert_id, triggered_at FROM hit WHERE rn = 1),
alerts AS (
  SELECT r.alert_id, t.triggered_at FROM rules r CROSS JOIN a LEFT JOIN trig t ON t.alert_id = r.alert_id
  WHERE r.created_at <= a.as_of
), counts AS (
  SELECT 'tick_history' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE ts < (SELECT as_of FROM a) - INTERVAL 30 DAY) AS rows_deleted FROM ticks
  UNION ALL
  SELECT 'market_bars', count(*), count(*) FILTER (WHERE window_start < (SELECT as_of FROM a) - INTERVAL 7 DAY) FROM bars
  UNION ALL
  SELECT 'price_alerts', count(*),
         count(*) FILTER (WHERE triggered_at < (SELECT as_of FROM a) - INTERVAL 1 DAY) FROM alerts
)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counts
