-- For each model, the rows it is trained on and those it is judged on.
-- uses: risk_labels, readmission_labels, feature_history, inpatient_stays
WITH folded AS (
    SELECT *, ('0x' || md5(concat('fold:', patient_id))[:8])::BIGINT % 5 AS fold,
           unnest(range(5)) AS held_out
    FROM risk_labels
)
SELECT 'mock' AS model, true AS trains, NULL AS judged_as,
       patient_id, total_cost, encounter_count, age, label
FROM risk_labels
UNION ALL
SELECT 'readmission', true, NULL, patient_id, total_cost, encounter_count, age, outcome.label
FROM risk_labels JOIN readmission_labels outcome USING (patient_id)
UNION ALL
SELECT 'fold ' || held_out, fold <> held_out, if(fold = held_out, fold::TEXT, NULL),
       patient_id, total_cost, encounter_count, age, label
FROM folded
UNION ALL
SELECT 'backtest', year(as_of_day) = 2019, as_of_day::TEXT,
       patient_id, total_cost, encounter_count, age, EXISTS (
           FROM inpatient_stays s
           WHERE s.patient_id = h.patient_id AND readmitted
             AND year(discharged_at) - year(as_of_day) BETWEEN 0 AND 2
       )::INT
FROM feature_history h
WHERE year(as_of_day) IN (2019, 2022)
