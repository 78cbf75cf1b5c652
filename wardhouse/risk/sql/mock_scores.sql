-- The rows of both batches and of the history, scored by the model of the mock label.
-- uses: patient_batches, feature_history, fitted_models
SELECT r.*,
       b0 + b1 * (total_cost - m1) / s1 + b2 * (encounter_count - m2) / s2 + b3 * (age - m3) / s3
           AS log_odds,
       1 / (1 + exp(-log_odds)) AS risk_score
FROM (FROM patient_batches UNION ALL BY NAME SELECT 'history' AS batch, * FROM feature_history) r
JOIN fitted_models ON model = 'mock'
