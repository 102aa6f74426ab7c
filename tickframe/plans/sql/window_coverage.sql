-- Runs of five-minute windows without a quote, from one row per expected window.
WITH seen AS (
  SELECT DISTINCT symbol, epoch_us(event_time) // 300000000 AS w FROM quotes WHERE symbol IS NOT NULL AND event_time IS NOT NULL
), span AS (SELECT min(w) AS lo, max(w) AS hi FROM seen), expected AS (
  SELECT symbol, unnest(range(greatest(lo, (epoch_us(added_at) + 299999999) // 300000000), hi + 1)) AS w FROM watchlist, span WHERE active
), missing AS (
  SELECT symbol, w, w - row_number() OVER (PARTITION BY symbol ORDER BY w) AS run FROM expected ANTI JOIN seen USING (symbol, w)
)
SELECT symbol, to_timestamp(min(w) * 300) AS missing_from, to_timestamp(max(w) * 300 + 300) AS missing_to, count(*) AS windows
FROM missing GROUP BY symbol, run
