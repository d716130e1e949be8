-- Market capitalisation at every minute's end: each minute is joined with every symbol's newest price by then.
WITH t AS (
  SELECT t.symbol, date_trunc('minute', CAST("timestamp" AS TIMESTAMP)) AS m, t.price, l.shares_outstanding AS shares
  FROM tick_history t JOIN listings l ON l.symbol = t.symbol AND l.shares_outstanding IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.symbol, m ORDER BY "timestamp" DESC, id DESC) = 1
), minutes AS (SELECT m, lag(m) OVER (ORDER BY m) AS before FROM (SELECT DISTINCT m FROM t)),
symbols AS (SELECT DISTINCT symbol FROM t),
grid AS (SELECT m, before, symbol FROM minutes, symbols),
now AS (
  SELECT g.m, g.before, g.symbol, CAST(t.shares AS DECIMAL(28,0)) * CAST(t.price AS DECIMAL(10,4)) AS worth
  FROM grid g ASOF JOIN t ON g.symbol = t.symbol AND g.m >= t.m
), both_rows AS (
  SELECT now.m, now.before, now.worth, earlier.worth AS worth_before
  FROM now LEFT JOIN now earlier ON earlier.symbol = now.symbol AND earlier.m = now.before
)
SELECT m AS window_start, CAST(sum(worth) AS DECIMAL(38,4)) AS market_cap, count(*) AS symbols_priced,
       CASE WHEN before IS NOT NULL THEN CAST(coalesce(sum(worth - worth_before), 0) AS DECIMAL(38,4)) END AS price_effect
FROM both_rows GROUP BY m, before
