-- Quote rows of the default symbol list.
SELECT symbol, "timestamp", "open", high, low, "close", volume, previous_close, event_time, seq
FROM quotes
WHERE symbol IN ('QZV', 'JXQ', 'VQK')
