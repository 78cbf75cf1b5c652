-- Every model's cases with their score, which is null if the model could not be fitted.
-- uses: model_cases, fitted_models
SELECT c.*,
       b0 + b1 * (total_cost - m1) / s1 + b2 * (encounter_count - m2) / s2 + b3 * (age - m3) / s3
           AS log_odds,
       1 / (1 + exp(-log_odds)) AS risk_score
FROM model_cases c LEFT JOIN fitted_models USING (model)
