-- The AUC is the Mann-Whitney statistic: the positives' mean rank, ties sharing theirs.
-- uses: scored_cases
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS shared_rank
    FROM scored_cases
    WHERE judged_as IS NOT NULL
    WINDOW by_score AS (PARTITION BY model, judged_as ORDER BY log_odds)
)
SELECT model, judged_as, count(*) AS cases, count(*) FILTER (label = 1) AS positives,
       avg(risk_score) AS mean_risk, avg((risk_score - label) ** 2) AS brier,
       (avg(shared_rank) FILTER (label = 1 AND log_odds IS NOT NULL) - (positives + 1) / 2)
           / nullif(cases - positives, 0) AS auc
FROM ranked
GROUP BY model, judged_as
