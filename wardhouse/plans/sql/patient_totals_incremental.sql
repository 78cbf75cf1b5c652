-- uses: encounter_upsert
SELECT patient_id, count(encounter_id) AS encounter_count,
       coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_cost
FROM encounter_upsert
WHERE patient_id IS NOT NULL
GROUP BY patient_id
