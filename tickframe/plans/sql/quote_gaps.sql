-- Consecutive quotes of a symbol (timed rows in event_time, seq order) more than 300 seconds apart.
WITH s AS (
  SELECT symbol, seq, event_time,
         lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time, seq) AS previous_time
  FROM quotes
  WHERE symbol IS NOT NULL AND event_time IS NOT NULL
)
SELECT symbol, seq, previous_time, event_time,
       (epoch_us(event_time) // 1000) - (epoch_us(previous_time) // 1000) AS gap_ms
FROM s
WHERE (epoch_us(event_time) // 1000) - (epoch_us(previous_time) // 1000) > 300000
