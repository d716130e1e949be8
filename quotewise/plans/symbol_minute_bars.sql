-- One bar for each symbol and minute with stored ticks, in the order of event time and id.
SELECT symbol, date_trunc('minute', CAST("timestamp" AS TIMESTAMP)) AS window_start,
       date_trunc('minute', CAST("timestamp" AS TIMESTAMP)) + INTERVAL 1 MINUTE AS window_end,
       CAST(first(price ORDER BY "timestamp", id) AS DOUBLE) AS open,
       CAST(max(price) AS DOUBLE) AS high,
       CAST(min(price) AS DOUBLE) AS low,
       CAST(last(price ORDER BY "timestamp", id) AS DOUBLE) AS close,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       count(*) AS ticks
FROM tick_history
GROUP BY ALL
