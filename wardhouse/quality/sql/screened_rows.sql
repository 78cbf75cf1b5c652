-- The rows of all five feeds, each with its feed and outcome. Other feeds' columns are null.
-- uses: screened_patients, screened_providers, screened_encounters, screened_facts
SELECT 'raw_patients' AS feed, * FROM screened_patients
UNION ALL BY NAME SELECT 'raw_providers' AS feed, * FROM screened_providers
UNION ALL BY NAME SELECT 'raw_encounters' AS feed, * FROM screened_encounters
UNION ALL BY NAME SELECT * FROM screened_facts
