-- New York wall-clock time and 'HH:mm' label of each timed quote.
SELECT seq, symbol, event_time,
       timezone('America/New_York', event_time) AS local_time,
       strftime(timezone('America/New_York', event_time), '%H:%M') AS label
FROM quotes
WHERE event_time IS NOT NULL
