-- Five-minute epoch-aligned tumbling mean close per symbol.
SELECT to_timestamp((epoch_us(event_time) // 300000000) * 300) AS window_start,
       to_timestamp((epoch_us(event_time) // 300000000) * 300 + 300) AS window_end,
       symbol,
       avg("close") AS moving_avg
FROM quotes
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
