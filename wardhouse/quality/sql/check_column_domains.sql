-- uses: patient_misfits, provider_misfits, visit_misfits, diagnosis_misfits, observation_misfits
-- uses: dim_clinical_codes
WITH found(table_name, misfit) AS (
    SELECT 'dim_patients', unnest(misfits) FROM patient_misfits
    UNION ALL SELECT 'dim_providers', unnest(misfits) FROM provider_misfits
    UNION ALL SELECT 'fact_encounters', unnest(misfits) FROM visit_misfits
    UNION ALL SELECT 'fact_conditions', unnest(misfits) FROM diagnosis_misfits
    UNION ALL SELECT 'fact_observations', unnest(misfits) FROM observation_misfits
    UNION ALL SELECT 'dim_clinical_codes', 'code too_long' FROM dim_clinical_codes
    WHERE length(code) > 255
)
SELECT table_name, split_part(misfit, ' ', 1) AS column_name, split_part(misfit, ' ', 2) AS problem,
       count(*) AS violations
FROM found
GROUP BY ALL
