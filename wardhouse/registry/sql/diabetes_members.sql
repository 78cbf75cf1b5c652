-- uses: diabetes_codes, parsed_diagnoses
SELECT patient AS patient_id, min(onset) AS first_onset, max(onset) AS last_onset,
       count(DISTINCT code) AS codes
FROM parsed_diagnoses
WHERE code IN (SELECT code FROM diabetes_codes) AND patient IN (SELECT id FROM raw_patients)
GROUP BY patient
