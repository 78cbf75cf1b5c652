-- uses: cohort_codes, parsed_diagnoses
SELECT cohort, patient AS patient_id, count(DISTINCT code) AS codes, min(onset) AS first_onset,
       max(onset) AS last_onset
FROM parsed_diagnoses JOIN cohort_codes USING (code)
WHERE patient IN (SELECT id FROM raw_patients)
GROUP BY cohort, patient
