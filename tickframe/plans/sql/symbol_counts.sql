-- Complete quotes per symbol.
SELECT symbol, count(*) AS quotes
FROM quotes
WHERE symbol IS NOT NULL AND event_time IS NOT NULL
  AND "close" IS NOT NULL AND NOT isnan("close")
  AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low)
GROUP BY symbol
