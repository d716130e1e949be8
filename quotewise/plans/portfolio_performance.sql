-- Each position priced by an as-of join with the day ends of its symbol, on every day with ticks.
WITH ends AS (
  SELECT symbol, CAST(timestamp AS DATE) AS day, arg_max(price, (timestamp, id)) AS price FROM tick_history GROUP BY ALL
), days AS (SELECT DISTINCT day FROM ends),
positions AS (
  SELECT user_id, upper(regexp_replace(p.symbol, '^\s+|\s+$', '', 'g')) AS symbol, p.quantity AS quantity
  FROM (SELECT user_id, UNNEST(positions) AS p FROM portfolios)
), priced AS (
  SELECT a.user_id, a.day, a.quantity, e.price
  FROM (SELECT * FROM positions, days) a ASOF LEFT JOIN ends e ON a.symbol = e.symbol AND a.day >= e.day
), total AS (
  SELECT user_id, day, sum(CAST(quantity AS DECIMAL(24,0)) * price) AS total,
         count(*) FILTER (WHERE quantity IS NULL OR price IS NULL) AS unpriced
  FROM priced GROUP BY ALL
), v AS (
  SELECT f.user_id, d.day, CAST(coalesce(t.total, 0) AS DECIMAL(38,4)) AS market_value, coalesce(t.unpriced, 0) AS unpriced_positions
  FROM portfolios f CROSS JOIN days d LEFT JOIN total t ON t.user_id = f.user_id AND t.day = d.day
)
SELECT user_id, day, market_value, market_value - lag(market_value) OVER w AS day_change,
       max(market_value) OVER w - market_value AS drawdown, unpriced_positions
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY day)
