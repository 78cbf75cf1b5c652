-- uses: patient_membership, parsed_visits
SELECT year(start_day)::INT AS visit_year, encounter_class, is_member, count(*) AS visits,
       count(DISTINCT patient_id) AS patients,
       coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_cost,
       coalesce(sum(total_cost), 0)::DOUBLE / patients AS cost_per_patient
FROM parsed_visits JOIN patient_membership USING (patient_id)
WHERE start_day IS NOT NULL
GROUP BY visit_year, encounter_class, is_member
