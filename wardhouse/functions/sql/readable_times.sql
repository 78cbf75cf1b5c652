-- Every readable time in the extract, with its day as written and its instant in seconds.
WITH texts AS (
    SELECT unnest([birthdate, deathdate]) AS text FROM raw_patients
    UNION SELECT birthdate FROM patient_updates
    UNION SELECT unnest([start_time, stop_time]) FROM raw_encounters
    UNION SELECT unnest([start_time, stop_time]) FROM encounter_updates
    UNION SELECT start_date FROM raw_conditions
    UNION SELECT start_date FROM condition_updates
    UNION SELECT obs_time FROM raw_observations
), parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.\d+)?'
            || '(?:Z|([+-])(\d{2}):(\d{2}))?)?$',
        ['written', 'h', 'm', 's', 'sign', 'zone_h', 'zone_m']
    ))
    FROM texts
), numbers AS (
    SELECT text, sign, try_cast(written AS DATE) AS day,
           coalesce(try_cast(COLUMNS('^(h|m|s|zone_h|zone_m)$') AS BIGINT), 0)
    FROM parts
)
SELECT text, day,
       (day - DATE '1970-01-01') * 86400 + h * 3600 + m * 60 + s
           - if(sign = '-', -1, 1) * (zone_h * 3600 + zone_m * 60) AS instant
FROM numbers
WHERE year(day) BETWEEN 1678 AND 2261
  AND h < 24 AND m < 60 AND s < 60 AND zone_h < 18 AND zone_m < 60
