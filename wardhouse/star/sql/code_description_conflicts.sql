-- uses: dim_clinical_codes
WITH entries AS (
    SELECT code, 'SNOMED-CT' AS code_type, description, count(*) AS row_count
    FROM raw_conditions GROUP BY ALL
    UNION ALL
    SELECT code, 'LOINC', description, count(*) FROM raw_observations GROUP BY ALL
)
SELECT e.*, e.code_type = d.code_type AND e.description IS NOT DISTINCT FROM d.description AS chosen
FROM entries e JOIN dim_clinical_codes d ON e.code = d.code
QUALIFY count(*) OVER (PARTITION BY e.code) > 1
