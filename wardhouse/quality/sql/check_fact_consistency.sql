WITH facts AS (
    SELECT 'raw_conditions' AS feed, encounter, patient FROM raw_conditions
    UNION ALL SELECT 'raw_observations', encounter, patient FROM raw_observations
), visits AS (
    SELECT id, list(DISTINCT patient) AS patients, min(patient) AS visit_patient_id
    FROM raw_encounters WHERE patient IS NOT NULL GROUP BY id
)
SELECT feed, encounter AS encounter_id, patient AS patient_id, visit_patient_id,
       count(*) AS row_count
FROM facts JOIN visits ON id = encounter
WHERE patient IS NOT NULL AND NOT list_contains(patients, patient)
GROUP BY ALL
