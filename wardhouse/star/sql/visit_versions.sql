-- Visit rows of the full extract (no update_id) and of the updates, converted alike.
-- uses: readable_times, readable_numbers
SELECT id AS encounter_id, patient AS patient_id, provider AS provider_id,
       coalesce(strftime(began.day, '%Y%m%d')::INT, 19000101) AS start_date_id,
       coalesce(strftime(ended.day, '%Y%m%d')::INT, 19000101) AS stop_date_id,
       encounterclass AS encounter_class, base.cost AS base_cost, total.cost AS total_cost,
       reasoncode AS reason_code, update_id, extract_date,
       began.day AS start_day, ended.day AS stop_day,
       began.instant AS start_at, ended.instant AS stop_at
FROM (FROM raw_encounters UNION ALL BY NAME FROM encounter_updates)
LEFT JOIN readable_times began ON began.text = start_time
LEFT JOIN readable_times ended ON ended.text = stop_time
LEFT JOIN readable_numbers base ON base.text = base_encounter_cost
LEFT JOIN readable_numbers total ON total.text = total_claim_cost
