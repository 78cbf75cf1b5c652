-- uses: patient_misfits
SELECT * EXCLUDE (fails_gate, misfits), CASE
    WHEN id IS NULL THEN 'null_key'
    WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'repeat'
    WHEN count(*) OVER (PARTITION BY id) > count(*) OVER (PARTITION BY r) THEN 'key_conflict'
    WHEN fails_gate OR len(misfits) > 0 THEN 'bad_value'
    ELSE 'accepted'
END AS outcome
FROM patient_misfits r
