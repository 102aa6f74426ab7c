-- The whole table numbered in (symbol, event_time, seq) order, NULLs last.
SELECT row_number() OVER (ORDER BY symbol NULLS LAST, event_time NULLS LAST, seq NULLS LAST) AS ordinal,
       symbol, "timestamp", "open", high, low, "close", volume, previous_close, event_time, seq
FROM quotes
