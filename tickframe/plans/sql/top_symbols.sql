-- The five symbols with most complete quotes, ties by symbol.
WITH counts AS (
  SELECT symbol, count(*) AS quotes
  FROM quotes
  WHERE symbol IS NOT NULL AND event_time IS NOT NULL
    AND "close" IS NOT NULL AND NOT isnan("close")
    AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low)
  GROUP BY symbol
)
SELECT CAST(row_number() OVER (ORDER BY quotes DESC, symbol) AS INTEGER) AS "rank", symbol, quotes
FROM counts
ORDER BY quotes DESC, symbol
LIMIT 5
