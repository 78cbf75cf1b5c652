-- Patient rows of the full extract (no update_id) and of the updates, against each gate rule.
-- uses: readable_times
SELECT p.*, unnest([
    {rule_name: 'future_birth_date', broken: coalesce(day > DATE '2025-01-01', false)},
    {rule_name: 'unreadable_birth_date', broken: birthdate IS NOT NULL AND day IS NULL},
    {rule_name: 'null_patient_id', broken: id IS NULL}
], recursive := true)
FROM (FROM raw_patients UNION ALL BY NAME FROM patient_updates) p
LEFT JOIN readable_times ON text = birthdate
