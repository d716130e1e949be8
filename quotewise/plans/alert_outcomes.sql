-- Every rule created by the history's newest event time: fired, replaced, expired or pending.
WITH k AS (
  SELECT alert_id, user_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         target_price, condition, CAST(created_at AS TIMESTAMP) AS created_at
  FROM alert_requests WHERE user_id IS NOT NULL
), rules AS (
  SELECT alert_id, 'alert:' || symbol || ':' || user_id AS alert_key, user_id, symbol, target_price, condition, created_at,
         least(created_at + INTERVAL 24 HOUR,
               lead(created_at) OVER (PARTITION BY symbol, user_id ORDER BY created_at, alert_id)) AS alert_end
  FROM k WHERE symbol IS NOT NULL AND symbol <> ''
), q AS (
  SELECT id, symbol, CAST("timestamp" AS TIMESTAMP) AS ts, CAST(price AS DOUBLE) AS price,
         least(CAST("timestamp" AS TIMESTAMP) + INTERVAL 300 SECOND,
               lead(CAST("timestamp" AS TIMESTAMP)) OVER (PARTITION BY symbol ORDER BY "timestamp", id)) AS quote_end
  FROM tick_history
), hit AS (
  SELECT a.alert_id, a.user_id, a.symbol, a.condition, a.target_price, q.price AS current_price, q.id AS quote_id,
         greatest(q.ts, a.created_at) AS triggered_at,
         row_number() OVER (PARTITION BY a.alert_id ORDER BY q.ts, q.id) AS rn
  FROM rules a JOIN q
    ON a.symbol = q.symbol
   AND greatest(q.ts, a.created_at) < least(q.quote_end, a.alert_end)
   AND ((a.condition = 'above' AND q.price >= a.target_price) OR (a.condition = 'below' AND q.price <= a.target_price))
), trig AS (
  SELECT alert_id, user_id, symbol, condition, target_price, current_price, quote_id, triggered_at FROM hit WHERE rn = 1
), a AS (SELECT max(CAST("timestamp" AS TIMESTAMP)) AS as_of FROM tick_history)
SELECT r.alert_id, r.user_id, r.symbol, r.condition,
       CASE WHEN t.triggered_at IS NOT NULL THEN 'fired'
            WHEN r.alert_end <= a.as_of AND r.alert_end < r.created_at + INTERVAL 24 HOUR THEN 'replaced'
            WHEN r.alert_end <= a.as_of THEN 'expired'
            ELSE 'pending' END AS status,
       t.triggered_at, r.alert_end
FROM rules r CROSS JOIN a
LEFT JOIN (SELECT alert_id, triggered_at FROM trig, a WHERE triggered_at <= a.as_of) t ON t.alert_id = r.alert_id
WHERE r.created_at <= a.as_of
