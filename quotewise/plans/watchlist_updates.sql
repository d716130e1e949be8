-- Every user's watched symbols with their newest tick at the history's newest event time, and the quantity held.
WITH t AS (
  SELECT symbol, id, CAST(price AS DOUBLE) AS price, CAST(change AS DOUBLE) AS change,
         CAST(change_percent AS DOUBLE) AS change_percent, volume, CAST("timestamp" AS TIMESTAMP) AS ts
  FROM tick_history
), a AS (SELECT max(ts) AS as_of FROM t),
q AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, id DESC) = 1),
w AS (
  SELECT DISTINCT user_id, upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS symbol
  FROM (SELECT user_id, UNNEST(symbols) AS s FROM portfolios)
), h AS (
  SELECT user_id, upper(regexp_replace(p.symbol, '^\s+|\s+$', '', 'g')) AS symbol, sum(p.quantity) AS quantity
  FROM (SELECT user_id, UNNEST(positions) AS p FROM portfolios) GROUP BY ALL
)
SELECT w.user_id, w.symbol,
       CASE WHEN q.ts IS NULL THEN 'unknown' WHEN q.ts > a.as_of - INTERVAL 300 SECOND THEN 'live' ELSE 'stale' END AS status,
       q.price, q.change, q.change_percent, q.volume, q.ts, CAST(coalesce(h.quantity, 0) AS BIGINT) AS quantity,
       a.as_of AS sent_at
FROM w CROSS JOIN a LEFT JOIN q USING (symbol) LEFT JOIN h ON h.user_id = w.user_id AND h.symbol = w.symbol
WHERE w.symbol != ''
