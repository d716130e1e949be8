-- Portfolios valued at every symbol's newest tick (no expiry) at the history's newest event time.
WITH t AS (SELECT symbol, id, price, CAST("timestamp" AS TIMESTAMP) AS ts FROM tick_history),
a AS (SELECT max(ts) AS as_of FROM t),
l AS (
  SELECT symbol, price FROM (
    SELECT t.*, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, id DESC) AS rn FROM t, a WHERE ts <= a.as_of
  ) WHERE rn = 1
), e AS (SELECT user_id, UNNEST(positions) AS pos FROM portfolios),
x AS (
  SELECT user_id, upper(regexp_replace(pos.symbol, '^\s+|\s+$', '', 'g')) AS sym, pos.quantity AS quantity,
         CAST(pos.unit_cost AS DECIMAL(18,6)) AS unit_cost
  FROM e
), j AS (SELECT x.*, l.price FROM x LEFT JOIN l ON x.sym = l.symbol),
g AS (
  SELECT user_id, count(*) AS positions,
         sum(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL THEN quantity * price END) AS mv,
         sum(CASE WHEN quantity IS NOT NULL AND unit_cost IS NOT NULL THEN quantity * unit_cost END) AS cb,
         sum(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL AND unit_cost IS NOT NULL
                  THEN quantity * (price - unit_cost) END) AS ug,
         count(*) FILTER (WHERE NOT (quantity IS NOT NULL AND price IS NOT NULL)) AS unpriced
  FROM j GROUP BY user_id
)
SELECT p.user_id, coalesce(g.positions, 0) AS positions,
       CAST(coalesce(g.mv, 0) AS DOUBLE) AS market_value, CAST(coalesce(g.cb, 0) AS DOUBLE) AS cost_basis,
       CAST(coalesce(g.ug, 0) AS DOUBLE) AS unrealized_gain, coalesce(g.unpriced, 0) AS unpriced_positions
FROM portfolios p LEFT JOIN g ON p.user_id = g.user_id
