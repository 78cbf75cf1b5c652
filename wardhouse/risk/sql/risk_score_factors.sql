-- uses: scored_cases, fitted_models
WITH effects AS (
    SELECT patient_id, risk_score, list_transform(
        [b1 * (total_cost - m1) / s1, b2 * (encounter_count - m2) / s2, b3 * (age - m3) / s3],
        lambda x: if(abs(x) < 1e-9, 0, x)
    ) AS effect
    FROM scored_cases JOIN fitted_models USING (model)
    WHERE model = 'mock'
)
SELECT patient_id, risk_score, effect[1] AS total_cost_effect, effect[2] AS encounter_count_effect,
       effect[3] AS age_effect,
       if(list_max(effect) > 0,
          ['total_cost', 'encounter_count', 'age'][list_position(effect, list_max(effect))],
          NULL) AS main_factor
FROM effects
