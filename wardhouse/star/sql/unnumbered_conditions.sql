-- The diagnosis fact without its surrogate key.
-- uses: parsed_diagnoses
SELECT patient AS patient_id, encounter AS encounter_id,
       coalesce(strftime(onset, '%Y%m%d')::INT, 19000101) AS start_date_id, code AS condition_code
FROM parsed_diagnoses
