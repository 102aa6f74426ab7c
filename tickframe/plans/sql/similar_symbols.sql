-- The five symbols whose daily returns correlate most with each symbol's.
WITH complete AS (
  SELECT *, CAST(event_time AT TIME ZONE 'America/New_York' AS DATE) AS trade_date FROM quotes
  WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND NOT isnan("close") AND NOT isnan(high) AND NOT isnan(low)
), bars AS (
  SELECT symbol, trade_date, nullif(arg_max("close", (event_time, seq)), 0) AS price FROM complete GROUP BY ALL
), days AS (
  SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS day_before FROM (SELECT DISTINCT trade_date FROM bars)
), returns AS (
  SELECT now.symbol, now.trade_date, now.price / past.price - 1 AS r
  FROM bars now JOIN days USING (trade_date) JOIN bars past ON past.symbol = now.symbol AND past.trade_date = day_before
  WHERE now.price / past.price IS NOT NULL
), compared AS (
  SELECT a.symbol, b.symbol AS companion, round(corr(a.r, b.r), 6) AS correlation, count(*) AS dates
  FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  GROUP BY ALL HAVING count(*) >= 10 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, companion) AS rank, companion, correlation, dates
FROM compared QUALIFY rank <= 5
