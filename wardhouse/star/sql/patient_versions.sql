-- Patient rows of the full extract (no update_id) and of the updates, converted alike.
-- uses: readable_times
SELECT id AS patient_id, first_name, last_name, gender, race, ethnicity,
       coalesce(marital, 'Unknown') AS marital_status, born.day AS birth_date, city, state,
       if(ends_with(zip, '.0'), zip[:-3], zip) AS zip, update_id, extract_date
FROM (FROM raw_patients UNION ALL BY NAME FROM patient_updates)
LEFT JOIN readable_times born ON born.text = birthdate
