-- Quotes with symbol, time, close, high and low present (not NULL, not NaN).
SELECT symbol, "timestamp", "open", high, low, "close", volume, previous_close, event_time, seq
FROM quotes
WHERE symbol IS NOT NULL AND event_time IS NOT NULL
  AND "close" IS NOT NULL AND NOT isnan("close")
  AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low)
