WITH lines AS (
    SELECT 'dim_patients' AS table_name, 'duplicate_patient_id' AS rule_name,
           count(*) AS checked_rows, count(*) FILTER (same_id > 1) AS violations
    FROM (SELECT count(id) OVER (PARTITION BY id) AS same_id FROM raw_patients)
    UNION ALL
    SELECT 'fact_encounters', 'missing_patient_id', count(*), count(*) - count(patient)
    FROM raw_encounters
    UNION ALL
    SELECT 'fact_conditions', 'missing_patient_id', count(*), count(*) - count(patient)
    FROM raw_conditions
    UNION ALL
    SELECT 'fact_observations', 'missing_patient_id', count(*), count(*) - count(patient)
    FROM raw_observations
)
SELECT *, violations = 0 AS passed, sum(violations) OVER () = 0 AS gate_passed FROM lines
