-- uses: parsed_observations
SELECT patient AS patient_id, day, instant, number
FROM parsed_observations
WHERE code = '840001-8' AND units = '%' AND number IS NOT NULL AND day IS NOT NULL
