-- uses: readable_times
WITH time_columns(feed, column_name) AS (
    VALUES ('raw_patients', 'birthdate'), ('raw_encounters', 'start_time'),
           ('raw_encounters', 'stop_time'), ('raw_conditions', 'start_date'),
           ('raw_observations', 'obs_time')
), cells(source, cell) AS (
    SELECT 'birthdate', birthdate FROM raw_patients
    UNION ALL SELECT 'start_time', start_time FROM raw_encounters
    UNION ALL SELECT 'stop_time', stop_time FROM raw_encounters
    UNION ALL SELECT 'start_date', start_date FROM raw_conditions
    UNION ALL SELECT 'obs_time', obs_time FROM raw_observations
)
SELECT feed, column_name, count(source) - count(cell) AS null_rows, count(day) AS readable_rows,
       count(cell) - count(day) AS unreadable_rows, min(day) AS first_day, max(day) AS last_day,
       count(cell) = count(day) AS strict_ok
FROM time_columns
LEFT JOIN cells ON source = column_name
LEFT JOIN readable_times ON text = cell
GROUP BY feed, column_name
