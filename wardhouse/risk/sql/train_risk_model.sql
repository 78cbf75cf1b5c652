-- uses: fitted_models
SELECT unnest(['total_cost', 'encounter_count', 'age', 'intercept']) AS term,
       unnest([b1, b2, b3, b0]) AS weight, unnest([m1, m2, m3, NULL]) AS mean,
       unnest([s1, s2, s3, NULL]) AS deviation, training_rows, positive_rows
FROM fitted_models
WHERE model = 'mock'
