-- Raw diagnoses and observations together, each with its feed and outcome.
-- uses: diagnosis_misfits, observation_misfits, screened_patients, screened_encounters
SELECT * EXCLUDE (misfits), CASE
    WHEN len(misfits) > 0 THEN 'bad_value'
    WHEN patient IS NOT NULL
        AND patient NOT IN (SELECT id FROM screened_patients WHERE outcome = 'accepted')
        OR encounter IS NOT NULL
        AND encounter NOT IN (SELECT id FROM screened_encounters WHERE outcome = 'accepted')
        THEN 'orphan'
    ELSE 'accepted'
END AS outcome
FROM (
    SELECT 'raw_conditions' AS feed, * FROM diagnosis_misfits
    UNION ALL BY NAME SELECT 'raw_observations' AS feed, * FROM observation_misfits
)
