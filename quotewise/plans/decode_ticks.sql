-- Every topic record decoded: JSON numbers or numeric strings, event time as UTC.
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
