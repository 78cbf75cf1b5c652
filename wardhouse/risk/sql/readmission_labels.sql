-- uses: inpatient_stays
SELECT id AS patient_id, count(start_at) AS stays, count(*) FILTER (readmitted) AS readmissions,
       (readmissions > 0)::INT AS label
FROM (SELECT DISTINCT id FROM raw_patients WHERE id IS NOT NULL)
LEFT JOIN inpatient_stays ON patient_id = id
GROUP BY id
