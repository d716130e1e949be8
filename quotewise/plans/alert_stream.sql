-- Fire-once alerts of every registered rule over the ticks the ingest stream keeps
-- (accepted, not late; stored symbol and price), ordered by (ts, partition, offset).
WITH d AS (
  WITH e AS (
    SELECT "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS broker_ts,
           try(decode("key")) AS key_symbol, try(decode("value")) AS v
    FROM quote_envelopes
  ), j AS (
    SELECT *, coalesce(try(json_type(v)) = 'OBJECT', false) AS is_obj FROM e
  ), f AS (
    SELECT "partition", "offset", broker_ts, key_symbol,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.symbol')) END AS symbol,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.price')) END AS price_t,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.volume')) END AS volume_t,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.timestamp')) END AS ts_t,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.change')) END AS change_t,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.change_percent')) END AS pct_t,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.high')) END AS high_t,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.low')) END AS low_t,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.open')) END AS open_t,
           CASE WHEN is_obj THEN try(json_extract_string(v, '$.previous_close')) END AS prev_t
    FROM j
  )
  SELECT "partition", "offset", broker_ts, key_symbol, symbol,
    CASE WHEN regexp_full_match(price_t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(price_t AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(volume_t, '-?(0|[1-9][0-9]*)') THEN TRY_CAST(volume_t AS BIGINT) END AS volume,
    CASE WHEN regexp_full_match(ts_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(ts_t AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(change_t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(change_t AS DOUBLE) END AS change,
    CASE WHEN regexp_full_match(pct_t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(pct_t AS DOUBLE) END AS change_percent,
    CASE WHEN regexp_full_match(high_t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(high_t AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low_t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(low_t AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(open_t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(open_t AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(prev_t, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(prev_t AS DOUBLE) END AS previous_close
  FROM f
), k AS (
  SELECT "partition", "offset", symbol, ts, CAST(TRY_CAST(round(price, 4) AS DECIMAL(10,4)) AS DOUBLE) AS price
  FROM d
  WHERE symbol IS NOT NULL AND symbol <> '' AND length(symbol) <= 10 AND price IS NOT NULL AND volume IS NOT NULL
    AND ts IS NOT NULL
    AND NOT (coalesce(abs(price) >= 1000000, false) OR coalesce(abs(change) >= 1000000, false)
      OR coalesce(abs(high) >= 1000000, false) OR coalesce(abs(low) >= 1000000, false)
      OR coalesce(abs(open) >= 1000000, false) OR coalesce(abs(previous_close) >= 1000000, false)
      OR coalesce(abs(change_percent) >= 10000, false))
    AND NOT coalesce(epoch_us(broker_ts) - epoch_us(ts) > 10000000, false)
), q AS (
  SELECT *, least(ts + INTERVAL 300 SECOND,
                  lead(ts) OVER (PARTITION BY symbol ORDER BY ts, "partition", "offset")) AS quote_end
  FROM k
), rk AS (
  SELECT alert_id, user_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         target_price, condition, CAST(created_at AS TIMESTAMP) AS created_at
  FROM alert_requests WHERE user_id IS NOT NULL
), rules AS (
  SELECT *, least(created_at + INTERVAL 24 HOUR,
                  lead(created_at) OVER (PARTITION BY symbol, user_id ORDER BY created_at, alert_id)) AS alert_end
  FROM rk WHERE symbol IS NOT NULL AND symbol <> ''
), hit AS (
  SELECT a.alert_id, a.user_id, a.symbol, a.condition, a.target_price, q.price AS current_price,
         q."partition", q."offset", greatest(q.ts, a.created_at) AS triggered_at,
         row_number() OVER (PARTITION BY a.alert_id ORDER BY q.ts, q."partition", q."offset") AS rn
  FROM rules a JOIN q
    ON a.symbol = q.symbol
   AND greatest(q.ts, a.created_at) < least(q.quote_end, a.alert_end)
   AND ((a.condition = 'above' AND q.price >= a.target_price) OR (a.condition = 'below' AND q.price <= a.target_price))
)
SELECT alert_id, user_id, symbol, condition, target_price, current_price, "partition", "offset", triggered_at
FROM hit WHERE rn = 1
