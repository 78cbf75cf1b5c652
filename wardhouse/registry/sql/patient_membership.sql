-- Every patient id, and whether it is in the diabetes registry.
-- uses: diabetes_members
SELECT DISTINCT id AS patient_id, id IN (SELECT patient_id FROM diabetes_members) AS is_member
FROM raw_patients
WHERE id IS NOT NULL
