-- uses: mock_scores, readmission_labels
WITH placed AS (
    SELECT risk_score, coalesce(label, 0) AS label,
           10 * (row_number() OVER (ORDER BY log_odds, patient_id NULLS FIRST) - 1)
               // count(*) OVER () + 1 AS decile
    FROM mock_scores LEFT JOIN readmission_labels USING (patient_id)
    WHERE batch = 'training'
)
SELECT decile::INT AS decile, count(*) AS patient_rows, min(risk_score) AS min_risk,
       avg(risk_score) AS mean_risk, max(risk_score) AS max_risk, avg(label) AS readmitted_share
FROM placed
GROUP BY decile
