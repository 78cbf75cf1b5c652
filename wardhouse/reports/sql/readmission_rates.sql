-- uses: settled_providers, inpatient_stays
SELECT organization_id, year(discharged_at)::INT AS discharge_year, count(*) AS discharges,
       count(*) FILTER (readmitted) AS readmissions, readmissions / discharges AS readmission_rate
FROM inpatient_stays LEFT JOIN settled_providers USING (provider_id)
WHERE discharged_at IS NOT NULL
GROUP BY organization_id, discharge_year
