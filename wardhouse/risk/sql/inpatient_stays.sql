-- The distinct stays with the start of the next one, and whether that is a readmission.
-- uses: parsed_visits
WITH stays AS (
    SELECT patient_id, start_at, stop_at, min(provider_id) AS provider_id,
           lead(start_at) OVER (PARTITION BY patient_id ORDER BY start_at, stop_at NULLS LAST)
               AS next_at
    FROM parsed_visits
    WHERE encounter_class = 'inpatient' AND patient_id IS NOT NULL AND start_at IS NOT NULL
    GROUP BY patient_id, start_at, stop_at
)
SELECT *, coalesce(next_at - stop_at BETWEEN 0 AND 2592000, false) AS readmitted,
       make_timestamp(start_at * 1000000) AS admitted_at,
       make_timestamp(stop_at * 1000000) AS discharged_at
FROM stays
