-- Daily bars for the newest 30 date keys of each accepted daily response; malformed bars marked bad_bar.
WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM vendor_responses
  WHERE "function" = 'TIME_SERIES_DAILY' AND status = 200 ORDER BY response_id
), j AS (
  SELECT response_id, symbol,
         CASE WHEN coalesce(try(json_type(body)) = 'OBJECT', false)
              THEN try(json_extract(body, '$."Time Series (Daily)"')) END AS s
  FROM r
), o AS (SELECT * FROM j WHERE try(json_type(s)) = 'OBJECT'),
k AS (
  SELECT response_id, symbol, s, UNNEST(list_slice(list_reverse(list_sort(json_keys(s))), 1, 30)) AS date_key FROM o
), b AS (
  SELECT response_id, symbol, date_key, json_extract(s, '$."' || date_key || '"') AS bar FROM k
), t AS (
  SELECT *,
    json_extract_string(bar, '$."4. close"') AS close_t, json_extract_string(bar, '$."1. open"') AS open_t,
    json_extract_string(bar, '$."2. high"') AS high_t, json_extract_string(bar, '$."3. low"') AS low_t,
    json_extract_string(bar, '$."5. volume"') AS vol_t,
    CASE WHEN regexp_full_match(date_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_key AS DATE) END AS bar_date
  FROM b
), n AS (
  SELECT *,
    CASE WHEN regexp_full_match(close_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(close_t, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(open_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(open_t, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(high_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(high_t, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(low_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(regexp_replace(low_t, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(vol_t, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(regexp_replace(vol_t, '^\s+|\s+$', '', 'g') AS BIGINT) END AS volume
  FROM t
), g AS (
  SELECT *, coalesce(price IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
                     AND volume IS NOT NULL AND bar_date IS NOT NULL, false) AS good
  FROM n
)
SELECT response_id, symbol, date_key, bar_date, CAST(bar_date AS TIMESTAMP) + INTERVAL 16 HOUR AS ts,
       CASE WHEN good THEN price END AS price, CASE WHEN good THEN open END AS open,
       CASE WHEN good THEN high END AS high, CASE WHEN good THEN low END AS low,
       CASE WHEN good THEN volume END AS volume, true AS is_historical,
       CASE WHEN good THEN 'ok' ELSE 'bad_bar' END AS bar_status
FROM g
