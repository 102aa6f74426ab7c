-- Twenty preceding scaled feature vectors and the next scaled close, per symbol.
WITH features AS (
  WITH series AS (
    SELECT symbol, event_time, seq, "timestamp",
           CASE WHEN isnan("open") THEN NULL ELSE "open" END AS "open",
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan("close") THEN NULL ELSE "close" END AS "close",
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
           CASE WHEN isnan(previous_close) THEN NULL ELSE previous_close END AS previous_close
    FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL
  ), s AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, seq) AS rn FROM series
  ), r AS (
    SELECT *,
           CASE WHEN lag("close") OVER w = 0 THEN NULL ELSE "close" / lag("close") OVER w - 1 END AS returns,
           "close" - lag("close") OVER w AS price_diff,
           CASE WHEN count("close") OVER w5 = 5 THEN avg("close") OVER w5 END AS moving_avg_5,
           CASE WHEN count("close") OVER w10 = 10 THEN avg("close") OVER w10 END AS moving_avg_10
    FROM s
    WINDOW w AS (PARTITION BY symbol ORDER BY rn),
           w5 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w10 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
  ), v AS (
    SELECT *,
           CASE WHEN count(returns) OVER w5 = 5 THEN stddev_samp(returns) OVER w5 END AS volatility
    FROM r
    WINDOW w5 AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
  )
  SELECT rn, symbol, event_time, seq, "timestamp", "open", high, low, "close", volume, previous_close,
         returns, volatility, moving_avg_5, moving_avg_10, price_diff
  FROM v
  WHERE "timestamp" IS NOT NULL AND "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND "close" IS NOT NULL AND volume IS NOT NULL AND previous_close IS NOT NULL AND returns IS NOT NULL
    AND volatility IS NOT NULL AND moving_avg_5 IS NOT NULL AND moving_avg_10 IS NOT NULL AND price_diff IS NOT NULL
), bounds AS (
  SELECT symbol,
         min("close") AS c0, max("close") AS c1, min(returns) AS r0, max(returns) AS r1,
         min(volatility) AS v0, max(volatility) AS v1, min(moving_avg_5) AS a0, max(moving_avg_5) AS a1,
         min(moving_avg_10) AS b0, max(moving_avg_10) AS b1, min(price_diff) AS d0, max(price_diff) AS d1,
         count(*) AS m
  FROM features GROUP BY symbol
), scaled AS (
  SELECT f.symbol, f.event_time, f.seq, b.m,
         row_number() OVER (PARTITION BY f.symbol ORDER BY f.rn) - 1 AS r,
         [ (f."close" - c0) / CASE WHEN c1 = c0 THEN 1 ELSE c1 - c0 END,
           (f.returns - r0) / CASE WHEN r1 = r0 THEN 1 ELSE r1 - r0 END,
           (f.volatility - v0) / CASE WHEN v1 = v0 THEN 1 ELSE v1 - v0 END,
           (f.moving_avg_5 - a0) / CASE WHEN a1 = a0 THEN 1 ELSE a1 - a0 END,
           (f.moving_avg_10 - b0) / CASE WHEN b1 = b0 THEN 1 ELSE b1 - b0 END,
           (f.price_diff - d0) / CASE WHEN d1 = d0 THEN 1 ELSE d1 - d0 END ] AS vec
  FROM features f JOIN bounds b ON b.symbol = f.symbol
), windowed AS (
  SELECT *, list(vec) OVER (PARTITION BY symbol ORDER BY r ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS x
  FROM scaled
)
SELECT symbol, r - 20 AS idx, event_time, seq, x, vec[1] AS y
FROM windowed
WHERE r >= 20
