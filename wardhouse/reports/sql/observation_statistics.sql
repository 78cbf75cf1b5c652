-- uses: parsed_observations
SELECT code, units, year(day)::INT AS obs_year, count(*) AS readings,
       count(DISTINCT patient) AS patients, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, stddev_pop(number) AS deviation
FROM parsed_observations
WHERE code IS NOT NULL AND number IS NOT NULL
GROUP BY ALL
