-- The default symbol's timed quotes, numbered from 0 in (event_time, seq) order.
SELECT row_number() OVER (ORDER BY event_time, seq) - 1 AS position,
       symbol, "timestamp", "open", high, low, "close", volume, previous_close, event_time, seq
FROM quotes
WHERE symbol = 'QZV' AND event_time IS NOT NULL
