-- uses: patient_versions
SELECT * EXCLUDE (update_id, extract_date), NULL::DOUBLE AS risk_score
FROM patient_versions
WHERE update_id IS NULL
