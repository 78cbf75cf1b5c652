-- uses: mock_scores
SELECT patient_id, first_name, last_name, gender, race, ethnicity, marital_status, birth_date,
       city, state, zip, risk_score
FROM mock_scores
WHERE batch = 'training'
