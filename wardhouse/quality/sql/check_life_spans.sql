-- uses: readable_times, parsed_visits, parsed_diagnoses, parsed_observations
WITH lives AS (
    SELECT id AS patient, min(born.day) AS born, max(coalesce(died.day, DATE '9999-12-31')) AS died
    FROM raw_patients
    LEFT JOIN readable_times born ON born.text = birthdate
    LEFT JOIN readable_times died ON died.text = deathdate
    GROUP BY id
), facts(feed, patient, day) AS (
    SELECT 'raw_encounters', patient_id, start_day FROM parsed_visits
    UNION ALL SELECT 'raw_conditions', patient, onset FROM parsed_diagnoses
    UNION ALL SELECT 'raw_observations', patient, day FROM parsed_observations
)
SELECT feed, if(day < born, 'before_birth', 'after_death') AS problem, count(*) AS row_count,
       count(DISTINCT patient) AS patients
FROM facts JOIN lives USING (patient)
WHERE day < born OR day > died
GROUP BY ALL
