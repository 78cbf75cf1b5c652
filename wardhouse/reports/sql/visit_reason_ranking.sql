-- uses: parsed_visits, dim_clinical_codes
WITH reasons AS (
    SELECT year(start_day)::INT AS visit_year, encounter_class, reason_code, description,
           count(*) AS visits, coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_cost
    FROM parsed_visits LEFT JOIN dim_clinical_codes ON code = reason_code
    WHERE reason_code IS NOT NULL AND start_day IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY visit_year, encounter_class ORDER BY total_cost DESC, reason_code
)::INT AS cost_rank
FROM reasons
QUALIFY cost_rank <= 10
