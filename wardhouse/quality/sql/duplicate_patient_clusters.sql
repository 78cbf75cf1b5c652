-- uses: dim_patients
WITH RECURSIVE people AS (
    SELECT DISTINCT patient_id, birth_date, nullif(translate(
        trim(COLUMNS('^(first_name|last_name|zip)$'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '')
    FROM dim_patients
    WHERE patient_id IS NOT NULL
), links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM people a JOIN people b USING (birth_date, first_name)
    WHERE a.last_name = b.last_name OR a.zip = b.zip
), reach(patient_id, reached) AS (
    SELECT patient_id, patient_id FROM people
    UNION
    SELECT patient_id, other FROM reach JOIN links ON one = reached
)
SELECT patient_id, min(reached) AS person_id, count(*) AS cluster_size FROM reach GROUP BY ALL
