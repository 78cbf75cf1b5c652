-- uses: parsed_visits, parsed_observations
SELECT id AS patient_id, count(start_date_id) AS visits,
       coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_cost,
       min(start_day) AS first_visit, max(start_day) AS last_visit,
       (SELECT count(DISTINCT code) FROM raw_conditions WHERE patient = id) AS diagnosis_codes,
       (SELECT count(*) FROM raw_observations WHERE patient = id) AS observations,
       (SELECT max(day) FROM parsed_observations WHERE patient = id) AS last_observed
FROM (SELECT DISTINCT id FROM raw_patients WHERE id IS NOT NULL)
LEFT JOIN parsed_visits ON patient_id = id
GROUP BY id
