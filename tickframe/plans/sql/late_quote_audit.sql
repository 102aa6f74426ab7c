-- Quotes whose window had closed: window_end at or before the latest earlier event time minus one minute.
WITH t AS (
  SELECT seq, symbol, event_time,
         max(event_time) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 MINUTE AS watermark,
         to_timestamp((epoch_us(event_time) // 300000000) * 300 + 300) AS window_end
  FROM quotes
  WHERE event_time IS NOT NULL
)
SELECT seq, symbol, event_time, window_end, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) // 1000 AS behind_ms
FROM t
WHERE window_end <= watermark
