-- uses: settled_providers, fact_encounters
SELECT provider_id, specialty, organization_id, count(start_date_id) AS visits,
       count(DISTINCT patient_id) AS patients,
       coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_cost,
       rank() OVER (PARTITION BY specialty ORDER BY visits DESC)::INT AS specialty_rank
FROM settled_providers LEFT JOIN fact_encounters USING (provider_id)
GROUP BY provider_id, specialty, organization_id
