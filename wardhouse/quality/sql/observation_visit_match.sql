-- uses: parsed_observations, parsed_visits
WITH unlinked AS (
    SELECT row_number() OVER () AS n, * FROM parsed_observations WHERE encounter IS NULL
)
SELECT patient AS patient_id, code, obs_time,
       first(v.encounter_id ORDER BY start_at DESC, v.encounter_id) AS encounter_id,
       count(DISTINCT v.encounter_id) AS candidates
FROM unlinked
LEFT JOIN (FROM parsed_visits WHERE encounter_id IS NOT NULL) v
    ON v.patient_id = patient AND instant BETWEEN start_at AND stop_at
GROUP BY n, patient, code, obs_time
