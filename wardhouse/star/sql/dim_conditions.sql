SELECT code, min(description) AS description, 'SNOMED-CT' AS code_type,
       count(*) AS diagnosis_rows, count(DISTINCT patient) AS patients
FROM raw_conditions
WHERE code IS NOT NULL
GROUP BY code
