-- uses: visit_versions
WITH versions AS (
    SELECT * EXCLUDE (start_day, stop_day, start_at, stop_at) FROM visit_versions
), winners AS (
    SELECT * FROM versions WHERE update_id IS NOT NULL AND encounter_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id ORDER BY extract_date DESC, update_id DESC
    ) = 1
)
SELECT * EXCLUDE (extract_date) FROM winners
UNION ALL
SELECT * EXCLUDE (extract_date) FROM versions ANTI JOIN winners USING (encounter_id)
WHERE update_id IS NULL
