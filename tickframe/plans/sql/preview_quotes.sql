-- The first five rows in (symbol, event_time, seq) order, NULLs last.
SELECT symbol, "timestamp", "open", high, low, "close", volume, previous_close, event_time, seq
FROM quotes
ORDER BY symbol NULLS LAST, event_time NULLS LAST, seq NULLS LAST
LIMIT 5
