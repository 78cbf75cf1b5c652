-- uses: mock_scores
SELECT patient_id, total_cost, encounter_count, age, risk_score
FROM mock_scores
WHERE batch = 'later'
