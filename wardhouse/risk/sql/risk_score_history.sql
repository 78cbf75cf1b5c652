-- uses: mock_scores
SELECT patient_id, birth_date, as_of_day, total_cost, encounter_count, age, risk_score
FROM mock_scores
WHERE batch = 'history'
