-- A symbol is held from each bar whose 5-bar mean price is above its 20-bar mean until the next bar.
WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM vendor_responses
  WHERE "function" = 'TIME_SERIES_DAILY' AND status = 200 ORDER BY response_id
), j AS (
  SELECT response_id, symbol, fetched_at,
         CASE WHEN coalesce(try(json_type(body)) = 'OBJECT', false)
              THEN try(json_extract(body, '$."Time Series (Daily)"')) END AS s
  FROM r
), o AS (SELECT * FROM j WHERE try(json_type(s)) = 'OBJECT'),
k AS (
  SELECT response_id, symbol, fetched_at, s, UNNEST(json_keys(s)) AS date_key FROM o
), b AS (
  SELECT response_id, symbol, fetched_at, date_key, json_extract(s, '$."' || date_key || '"') AS bar FROM k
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
), bars AS (
  SELECT DISTINCT ON (symbol, bar_date) symbol, bar_date AS day, price, low, high FROM g WHERE good
  ORDER BY symbol, bar_date, fetched_at DESC, response_id DESC, date_key DESC
), p AS (
  SELECT symbol, day, CAST(price AS DECIMAL(38,4)) AS price FROM bars
  WHERE round(price, 4) > 0 AND round(price, 4) < 1000000
), w AS (
  SELECT symbol, day, price, lead(price) OVER (PARTITION BY symbol ORDER BY day) AS next_price,
         sum(price) OVER f * count(*) OVER s > sum(price) OVER s * count(*) OVER f AS above
  FROM p
  WINDOW f AS (PARTITION BY symbol ORDER BY day ROWS 4 PRECEDING), s AS (PARTITION BY symbol ORDER BY day ROWS 19 PRECEDING)
)
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS bars,
       count(*) FILTER (WHERE above AND next_price IS NOT NULL) AS bars_held,
       coalesce(product(CAST(next_price AS DOUBLE) / CAST(price AS DOUBLE)) FILTER (WHERE above AND next_price IS NOT NULL), 1) AS strategy_growth,
       CAST(arg_max(price, day) AS DOUBLE) / CAST(arg_min(price, day) AS DOUBLE) AS hold_growth
FROM w GROUP BY symbol
