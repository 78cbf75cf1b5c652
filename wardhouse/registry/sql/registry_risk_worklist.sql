-- uses: mock_scores, diabetes_members
SELECT state, patient_id,
       row_number() OVER (PARTITION BY state ORDER BY max(log_odds) DESC, patient_id)::INT
           AS risk_rank,
       max(risk_score) AS risk_score
FROM mock_scores JOIN diabetes_members USING (patient_id)
WHERE batch = 'training'
GROUP BY state, patient_id
QUALIFY risk_rank <= 25
