-- The patient rows with their features, before ('training') and after ('later') the updates.
-- uses: dim_patients, fact_encounters, patient_upsert, encounter_upsert
WITH patients AS (
    SELECT 'training' AS batch, * EXCLUDE (risk_score) FROM dim_patients
    UNION ALL SELECT 'later', * EXCLUDE (update_id) FROM patient_upsert
), totals(batch, patient_id, cost, visits) AS (
    SELECT 'training', patient_id, sum(total_cost), count(encounter_id)
    FROM fact_encounters GROUP BY ALL
    UNION ALL
    SELECT 'later', patient_id, sum(total_cost), count(encounter_id)
    FROM encounter_upsert GROUP BY ALL
)
SELECT patients.*, coalesce(cost, 0)::DOUBLE AS total_cost, coalesce(visits, 0) AS encounter_count,
       coalesce(
           DATE '2025-01-01' - birth_date,
           avg(DATE '2025-01-01' - birth_date) OVER (PARTITION BY batch)
       ) / 365.25::DOUBLE AS age
FROM patients LEFT JOIN totals USING (batch, patient_id)
