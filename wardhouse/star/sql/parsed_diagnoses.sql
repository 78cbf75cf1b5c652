-- Raw diagnoses with the day of their onset.
-- uses: readable_times
SELECT raw_conditions.*, day AS onset
FROM raw_conditions LEFT JOIN readable_times ON text = start_date
