-- uses: gated_patients, gated_visits
WITH rules(table_name, rule_name) AS (
    VALUES ('dim_patients', 'future_birth_date'), ('dim_patients', 'unreadable_birth_date'),
           ('dim_patients', 'null_patient_id'), ('fact_encounters', 'negative_cost')
), checks AS (
    SELECT rule_name, broken FROM gated_patients WHERE update_id IS NULL
    UNION ALL SELECT rule_name, broken FROM gated_visits WHERE update_id IS NULL
), lines AS (
    SELECT table_name, rule_name, count(broken) AS checked_rows,
           count(*) FILTER (broken) AS violations
    FROM rules LEFT JOIN checks USING (rule_name)
    GROUP BY ALL
)
SELECT *, violations = 0 AS passed, sum(violations) OVER () = 0 AS gate_passed FROM lines
