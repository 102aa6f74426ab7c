-- Complete quote rows of the five most-quoted symbols.
WITH complete AS (
  SELECT symbol, "timestamp", "open", high, low, "close", volume, previous_close, event_time, seq
  FROM quotes
  WHERE symbol IS NOT NULL AND event_time IS NOT NULL
    AND "close" IS NOT NULL AND NOT isnan("close")
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
), top AS (
  SELECT symbol FROM complete GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 5
)
SELECT c.* FROM complete c WHERE c.symbol IN (SELECT symbol FROM top)
