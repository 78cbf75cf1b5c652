-- Each pass carries a series' remaining values as a list. The tolerance keeps a value that lies
-- exactly four deviations from the mean.
-- uses: parsed_observations
WITH RECURSIVE passes(code, units, kept) AS (
    SELECT code, units, list(number) FROM parsed_observations
    WHERE code IS NOT NULL AND number IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT code, units, list_filter(kept, lambda x: abs(x - mean) <= 4.000000001 * spread) AS rest
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM passes)
    WHERE len(rest) < len(kept) AND list_min(kept) < list_max(kept)
), series AS (
    SELECT code, units, max(len(kept)) AS readings, arg_min(kept, len(kept)) AS kept
    FROM passes
    GROUP BY ALL
)
SELECT code, units, readings, readings - len(kept) AS outliers, list_min(kept) AS low_value,
       list_max(kept) AS high_value, list_avg(kept) AS mean_value
FROM series
