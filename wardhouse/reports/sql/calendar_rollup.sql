-- uses: fact_encounters, dim_date
SELECT CASE grouping(year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
       END AS grain,
       year, quarter, month, count(*) AS visits, count(*) FILTER (is_weekend) AS weekend_visits,
       coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_cost
FROM fact_encounters JOIN dim_date ON date_id = start_date_id
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
