-- Five- and ten-row trailing mean close, defined only on full frames.
WITH series AS (
  SELECT seq, symbol, event_time, CASE WHEN isnan("close") THEN NULL ELSE "close" END AS c
  FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL
), s AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, seq) AS rn FROM series
)
SELECT seq, symbol, event_time,
       CASE WHEN count(c) OVER w5 = 5 THEN avg(c) OVER w5 END AS moving_avg_5,
       CASE WHEN count(c) OVER w10 = 10 THEN avg(c) OVER w10 END AS moving_avg_10
FROM s
WINDOW w5 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
