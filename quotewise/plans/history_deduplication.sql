-- Each stored tick once: the copy with the lowest id.
SELECT min(id) AS id, symbol, price, volume, timestamp AS ts, change, change_percent, high, low, open, previous_close,
       arg_min(created_at, id) AS created_at, count(*) - 1 AS copies_removed
FROM tick_history
GROUP BY symbol, price, volume, timestamp, change, change_percent, high, low, open, previous_close
