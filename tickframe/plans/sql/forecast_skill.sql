-- Errors of forecasts and of the latest price before them.
WITH prices AS (
  SELECT symbol, event_time AS at, arg_max("close", seq) AS price FROM quotes
  WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND "close" <> 0 AND NOT isnan("close") GROUP BY 1, 2
), matched AS (
  SELECT f.run_id, f.symbol, f.fold, f.actual, f.predicted, p.price,
         f.actual IS NOT NULL AND f.predicted IS NOT NULL AND NOT isnan(f.actual) AND NOT isnan(f.predicted) AS usable
  FROM forecasts f ASOF LEFT JOIN prices p ON f.symbol = p.symbol AND f.event_time > p.at
)
SELECT run_id, symbol, fold,
       count(*) FILTER (usable AND price IS NOT NULL) AS n,
       count(*) FILTER (usable AND price IS NULL) AS unmatched,
       avg(abs(actual - predicted)) FILTER (usable AND price IS NOT NULL) AS mae,
       avg(abs(actual - price)) FILTER (usable AND price IS NOT NULL) AS last_price_mae,
       count(*) FILTER (usable AND actual <> price) AS moved,
       count(*) FILTER (usable AND sign(actual - price) * sign(predicted - price) > 0) AS right_way
FROM matched GROUP BY 1, 2, 3
