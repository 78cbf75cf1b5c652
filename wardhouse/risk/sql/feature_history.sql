-- The features on ten New Year's Days, from the visits that started before each.
-- uses: dim_patients, parsed_visits
WITH moments AS (
    SELECT patient_id, birth_date, make_date(unnest(range(2016, 2026)), 1, 1) AS as_of_day
    FROM (SELECT DISTINCT patient_id, birth_date FROM dim_patients WHERE patient_id IS NOT NULL)
)
SELECT m.patient_id, birth_date, as_of_day, coalesce(sum(total_cost), 0)::DOUBLE AS total_cost,
       count(encounter_id) AS encounter_count, (as_of_day - birth_date) / 365.25::DOUBLE AS age
FROM moments m LEFT JOIN parsed_visits v ON v.patient_id = m.patient_id AND start_day < as_of_day
WHERE as_of_day >= birth_date
GROUP BY m.patient_id, birth_date, as_of_day
