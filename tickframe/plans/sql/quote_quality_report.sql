-- Per-symbol data-quality counts; NULL symbols form one group.
SELECT symbol,
       count(*) AS "rows",
       count(DISTINCT seq) AS distinct_seq,
       count(*) FILTER (WHERE event_time IS NULL) AS null_time,
       count(*) FILTER (WHERE "close" IS NULL OR isnan("close")) AS missing_close,
       count(*) FILTER (WHERE "close" = 0) AS zero_close,
       count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS missing_volume,
       count(*) FILTER (WHERE symbol IS NOT NULL AND event_time IS NOT NULL
                          AND "close" IS NOT NULL AND NOT isnan("close")
                          AND high IS NOT NULL AND NOT isnan(high)
                          AND low IS NOT NULL AND NOT isnan(low)) AS complete
FROM quotes
GROUP BY symbol
