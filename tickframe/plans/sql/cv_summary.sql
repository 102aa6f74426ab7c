-- Unweighted mean over folds 1-3 of each fold's metrics, per run and symbol.
WITH f AS (
  SELECT run_id, symbol, fold, actual, predicted,
         actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL AND NOT isnan(predicted) AS usable
  FROM forecasts
  WHERE fold BETWEEN 1 AND 3
), m AS (
  SELECT run_id, symbol, fold,
         count(*) FILTER (WHERE usable) AS n,
         avg(abs(actual - predicted)) FILTER (WHERE usable) AS mae,
         avg((actual - predicted) * (actual - predicted)) FILTER (WHERE usable) AS mse,
         100 * avg(abs((actual - predicted) / actual)) FILTER (WHERE usable AND actual <> 0) AS mape
  FROM f
  GROUP BY run_id, symbol, fold
)
SELECT run_id, symbol,
       CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS folds,
       avg(mae) AS mae, avg(mse) AS mse, avg(sqrt(mse)) AS rmse, avg(mape) AS mape
FROM m
GROUP BY run_id, symbol
