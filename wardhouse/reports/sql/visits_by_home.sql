-- uses: encounter_upsert, dim_patients_history
WITH dated AS (
    SELECT *, strptime(start_date_id::VARCHAR, '%Y%m%d')::DATE AS day FROM encounter_upsert
)
SELECT date_trunc('month', day)::DATE AS month_start, was.patient_id IS NOT NULL AS registered,
       was.state, was.city, count(*) AS visits, count(DISTINCT v.patient_id) AS patients,
       coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_cost,
       count(was.patient_id) FILTER (
           was.state IS DISTINCT FROM now.state OR was.city IS DISTINCT FROM now.city
       ) AS moved_visits
FROM dated v
LEFT JOIN dim_patients_history was ON was.patient_id = v.patient_id
      AND coalesce(was.valid_from <= day, true) AND coalesce(day < was.valid_to, true)
LEFT JOIN (FROM dim_patients_history WHERE valid_to IS NULL) now ON now.patient_id = v.patient_id
GROUP BY ALL
