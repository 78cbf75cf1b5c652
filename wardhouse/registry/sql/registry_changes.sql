-- uses: dim_patients, patient_upsert, readable_times
WITH patients AS (
    SELECT false AS later, * EXCLUDE (risk_score) FROM dim_patients
    UNION ALL SELECT true, * EXCLUDE (update_id) FROM patient_upsert
), diagnoses AS (
    SELECT later, patient AS patient_id, code, coalesce(day, DATE '1900-01-01') AS onset,
           min(description) OVER (PARTITION BY later, code) AS diagnosis
    FROM (
        SELECT unnest([false, true]) AS later, * FROM raw_conditions
        UNION ALL BY NAME SELECT true AS later, * FROM condition_updates
    )
    LEFT JOIN readable_times ON text = start_date
    WHERE code IS NOT NULL
), registry AS (
    SELECT later, patient_id, first_name, last_name, gender,
           year(age(DATE '2025-01-01', birth_date)) AS age, city, state, diagnosis, onset
    FROM patients JOIN diagnoses USING (later, patient_id)
    WHERE code IN ('44054006', 'E08', 'E09', 'E10', 'E11', 'E13')
       OR regexp_matches(diagnosis, '[Dd][Ii][Aa][Bb][Ee][Tt][Ee][Ss]')
), was AS (
    SELECT * EXCLUDE (later) FROM registry WHERE NOT later
), now AS (
    SELECT * EXCLUDE (later) FROM registry WHERE later
), differences AS (
    SELECT patient_id, true AS added FROM (FROM now EXCEPT FROM was)
    UNION ALL SELECT patient_id, false FROM (FROM was EXCEPT FROM now)
)
SELECT patient_id, CASE
    WHEN patient_id NOT IN (SELECT patient_id FROM was) THEN 'entered'
    WHEN patient_id NOT IN (SELECT patient_id FROM now) THEN 'left'
    ELSE 'changed'
END AS change_kind,
       count(*) FILTER (added) AS rows_added, count(*) FILTER (NOT added) AS rows_removed
FROM differences
GROUP BY patient_id
