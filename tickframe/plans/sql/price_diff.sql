-- Close minus the previous row's close, per symbol series.
WITH series AS (
  SELECT seq, symbol, event_time, CASE WHEN isnan("close") THEN NULL ELSE "close" END AS c
  FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, seq) AS rn FROM series
)
SELECT seq, symbol, event_time, c - lag(c) OVER (PARTITION BY symbol ORDER BY rn) AS price_diff
FROM s
