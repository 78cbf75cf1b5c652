-- uses: all_days, parsed_visits, parsed_diagnoses, parsed_observations
WITH used AS (
    SELECT unnest([start_day, stop_day]) AS d FROM parsed_visits
    UNION SELECT onset FROM parsed_diagnoses
    UNION SELECT day FROM parsed_observations
)
SELECT * FROM all_days
WHERE full_date BETWEEN (SELECT min(d) FROM used) AND (SELECT max(d) FROM used)
   OR date_id = 19000101
