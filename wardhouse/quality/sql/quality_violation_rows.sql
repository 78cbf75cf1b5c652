-- uses: gated_patients, gated_visits
SELECT 'raw_patients' AS feed, rule_name, id AS record_id,
       if(rule_name = 'null_patient_id', 'id', 'birthdate') AS column_name,
       if(rule_name = 'null_patient_id', id, birthdate) AS raw_value
FROM gated_patients WHERE update_id IS NULL AND broken
UNION ALL
SELECT 'raw_encounters', rule_name, id, 'base_encounter_cost', base_encounter_cost
FROM gated_visits WHERE update_id IS NULL AND base_number < 0
UNION ALL
SELECT 'raw_encounters', rule_name, id, 'total_claim_cost', total_claim_cost
FROM gated_visits WHERE update_id IS NULL AND total_number < 0
