-- uses: patient_versions
WITH winners AS (
    SELECT * FROM patient_versions WHERE update_id IS NOT NULL AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id ORDER BY extract_date DESC, update_id DESC
    ) = 1
)
SELECT * EXCLUDE (extract_date) FROM winners
UNION ALL
SELECT * EXCLUDE (extract_date) FROM patient_versions ANTI JOIN winners USING (patient_id)
WHERE update_id IS NULL
