-- Error metrics per run, symbol and fold; zero actuals are skipped for MAPE.
WITH f AS (
  SELECT run_id, symbol, fold, actual, predicted,
         actual IS NOT NULL AND NOT isnan(actual) AND predicted IS NOT NULL AND NOT isnan(predicted) AS usable
  FROM forecasts
)
SELECT run_id, symbol, fold,
       count(*) FILTER (WHERE usable) AS n,
       avg(abs(actual - predicted)) FILTER (WHERE usable) AS mae,
       avg((actual - predicted) * (actual - predicted)) FILTER (WHERE usable) AS mse,
       sqrt(avg((actual - predicted) * (actual - predicted)) FILTER (WHERE usable)) AS rmse,
       100 * avg(abs((actual - predicted) / actual)) FILTER (WHERE usable AND actual <> 0) AS mape,
       count(*) FILTER (WHERE usable AND actual = 0) AS zero_actuals
FROM f
GROUP BY run_id, symbol, fold
