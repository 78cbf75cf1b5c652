-- uses: visit_misfits, screened_patients, screened_providers
SELECT * EXCLUDE (fails_gate, misfits), CASE
    WHEN id IS NULL THEN 'null_key'
    WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'repeat'
    WHEN count(*) OVER (PARTITION BY id) > count(*) OVER (PARTITION BY r) THEN 'key_conflict'
    WHEN fails_gate OR len(misfits) > 0 THEN 'bad_value'
    WHEN patient IS NOT NULL
        AND patient NOT IN (SELECT id FROM screened_patients WHERE outcome = 'accepted')
        OR provider IS NOT NULL
        AND provider NOT IN (SELECT id FROM screened_providers WHERE outcome = 'accepted')
        THEN 'orphan'
    ELSE 'accepted'
END AS outcome
FROM visit_misfits r
