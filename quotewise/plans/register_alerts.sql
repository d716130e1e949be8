-- Alert rules: normalised symbol, key per (symbol, user), validity with replacement and 24 h expiry.
WITH k AS (
  SELECT alert_id, user_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         target_price, condition, CAST(created_at AS TIMESTAMP) AS created_at
  FROM alert_requests WHERE user_id IS NOT NULL
), rules AS (
  SELECT alert_id, 'alert:' || symbol || ':' || user_id AS alert_key, user_id, symbol, target_price, condition, created_at,
         least(created_at + INTERVAL 24 HOUR,
               lead(created_at) OVER (PARTITION BY symbol, user_id ORDER BY created_at, alert_id)) AS alert_end
  FROM k WHERE symbol IS NOT NULL AND symbol <> ''
)
SELECT * FROM rules
