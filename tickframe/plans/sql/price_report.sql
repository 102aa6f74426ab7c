-- Close, high and low of the five most-quoted symbols in New York time.
WITH complete AS (
  SELECT * FROM quotes
  WHERE symbol IS NOT NULL AND event_time IS NOT NULL
    AND "close" IS NOT NULL AND NOT isnan("close")
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
), top AS (
  SELECT symbol FROM complete GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 5
)
SELECT symbol, event_time,
       timezone('America/New_York', event_time) AS local_time,
       strftime(timezone('America/New_York', event_time), '%H:%M') AS label,
       "close", high, low
FROM complete
WHERE symbol IN (SELECT symbol FROM top)
