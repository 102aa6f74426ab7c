-- The last complete quote of each symbol and New York day.
WITH complete AS (
  SELECT *, CAST(event_time AT TIME ZONE 'America/New_York' AS DATE) AS trade_date FROM quotes
  WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND NOT isnan("close") AND NOT isnan(high) AND NOT isnan(low)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY event_time DESC, seq DESC) AS place,
         count(*) OVER (PARTITION BY symbol, trade_date) AS quotes
  FROM complete
)
SELECT symbol, trade_date, "open", high, low, "close", volume, previous_close,
       CASE WHEN previous_close <> 0 AND NOT isnan(previous_close) THEN "close" / previous_close - 1 END AS day_return, quotes
FROM ranked WHERE place = 1
