-- Return of each series row against the previous row of its symbol; NaN counts as NULL.
WITH series AS (
  SELECT seq, symbol, event_time, CASE WHEN isnan("close") THEN NULL ELSE "close" END AS c
  FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, seq) AS rn FROM series
)
SELECT seq, symbol, event_time, c AS "close",
       CASE WHEN lag(c) OVER w = 0 THEN NULL ELSE c / lag(c) OVER w - 1 END AS returns
FROM s
WINDOW w AS (PARTITION BY symbol ORDER BY rn)
