-- uses: patient_membership, dim_conditions, diabetes_codes
WITH counts AS (
    SELECT code, count(DISTINCT patient) FILTER (is_member) AS members_with,
           count(DISTINCT patient) FILTER (NOT is_member) AS others_with
    FROM raw_conditions JOIN patient_membership ON patient_id = patient
    GROUP BY code
)
SELECT code, description, members_with, others_with,
       members_with / (SELECT count(*) FROM patient_membership WHERE is_member) AS member_share,
       others_with / (SELECT nullif(count(*), 0) FROM patient_membership WHERE NOT is_member)
           AS other_share
FROM counts JOIN dim_conditions USING (code) ANTI JOIN diabetes_codes USING (code)
WHERE members_with > 0
