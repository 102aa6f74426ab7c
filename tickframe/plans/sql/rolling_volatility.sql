-- Sample standard deviation of the last five returns, all present.
WITH series AS (
  SELECT seq, symbol, event_time, CASE WHEN isnan("close") THEN NULL ELSE "close" END AS c
  FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, seq) AS rn FROM series
), r AS (
  SELECT *, CASE WHEN lag(c) OVER w = 0 THEN NULL ELSE c / lag(c) OVER w - 1 END AS returns
  FROM s WINDOW w AS (PARTITION BY symbol ORDER BY rn)
)
SELECT seq, symbol, event_time,
       CASE WHEN count(returns) OVER w5 = 5 THEN stddev_samp(returns) OVER w5 END AS volatility
FROM r
WINDOW w5 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
