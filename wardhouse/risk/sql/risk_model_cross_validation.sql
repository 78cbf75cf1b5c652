-- uses: model_quality
SELECT try_cast(judged_as AS INT) AS fold, cases AS test_rows, positives AS positive_rows,
       auc, brier
FROM model_quality
WHERE model LIKE 'fold %'
