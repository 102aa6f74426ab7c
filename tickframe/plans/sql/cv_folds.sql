-- Three expanding-window folds over each symbol's training samples.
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
  SELECT symbol, event_time, seq, "timestamp", "open", high, low, "close", volume, previous_close,
         returns, volatility, moving_avg_5, moving_avg_10, price_diff
  FROM v
  WHERE "timestamp" IS NOT NULL AND "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND "close" IS NOT NULL AND volume IS NOT NULL AND previous_close IS NOT NULL AND returns IS NOT NULL
    AND volatility IS NOT NULL AND moving_avg_5 IS NOT NULL AND moving_avg_10 IS NOT NULL AND price_diff IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time, seq) - 1 AS r,
         count(*) OVER (PARTITION BY symbol) AS m
  FROM features
)
, train AS (
  SELECT symbol, r - 20 AS idx, (4 * (m - 20)) // 5 AS n FROM ranked WHERE r >= 20
), folds AS (
  SELECT t.symbol, f.fold, t.idx, t.n - (4 - f.fold) * (t.n // 4) AS lo, t.n - (3 - f.fold) * (t.n // 4) AS hi
  FROM train t CROSS JOIN (VALUES (1), (2), (3)) f(fold)
  WHERE t.n >= 4 AND t.idx < t.n
)
SELECT symbol, CAST(fold AS INTEGER) AS fold, idx, CASE WHEN idx < lo THEN 'train' ELSE 'test' END AS role
FROM folds
WHERE idx < hi
