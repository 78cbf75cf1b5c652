-- uses: dim_conditions
SELECT code, description, code_type FROM dim_conditions
UNION ALL
SELECT code, min(description), 'LOINC'
FROM raw_observations ANTI JOIN dim_conditions USING (code)
WHERE code IS NOT NULL
GROUP BY code
