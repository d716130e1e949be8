-- Wilder's 14-tick RSI per stored tick as a sequential recursion per symbol; rounded to 6 places.
WITH RECURSIVE t AS (
  SELECT id, symbol, CAST("timestamp" AS TIMESTAMP) AS ts, CAST(price AS DOUBLE) AS price,
         row_number() OVER (PARTITION BY symbol ORDER BY "timestamp", id) AS rn
  FROM tick_history
), c AS (
  SELECT *, price - lag(price) OVER (PARTITION BY symbol ORDER BY rn) AS chg FROM t
), g AS (
  SELECT *, greatest(chg, 0) AS gain, greatest(-chg, 0) AS loss,
         avg(greatest(chg, 0)) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14,
         avg(greatest(-chg, 0)) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14
  FROM c
), r AS (
  SELECT symbol, rn, g14 AS gs, l14 AS ls FROM g WHERE rn = 15
  UNION ALL
  SELECT g.symbol, g.rn, (1 - 1.0 / 14) * r.gs + (1.0 / 14) * g.gain, (1 - 1.0 / 14) * r.ls + (1.0 / 14) * g.loss
  FROM r JOIN g ON g.symbol = r.symbol AND g.rn = r.rn + 1
)
SELECT t.id, t.symbol, t.ts, t.price,
       round(CASE WHEN r.gs + r.ls <> 0 THEN 100 * r.gs / (r.gs + r.ls) END, 6) AS rsi
FROM t LEFT JOIN r ON r.symbol = t.symbol AND r.rn = t.rn
