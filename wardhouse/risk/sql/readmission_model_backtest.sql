-- uses: model_quality
SELECT cutoff::DATE AS cutoff, coalesce(cases, 0) AS cases, coalesce(positives, 0) AS positives,
       mean_risk, brier, auc
FROM (VALUES ('2019-01-01'), ('2022-01-01')) cutoffs(cutoff)
LEFT JOIN model_quality ON model = 'backtest' AND judged_as = cutoff
