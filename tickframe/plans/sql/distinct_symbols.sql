-- Every distinct non-NULL symbol.
SELECT DISTINCT symbol FROM quotes WHERE symbol IS NOT NULL
