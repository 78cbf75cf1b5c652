-- uses: inpatient_stays
WITH stays AS (
    SELECT patient_id, admitted_at::DATE AS first_day, discharged_at::DATE AS last_day
    FROM inpatient_stays
    WHERE stop_at >= start_at
), days AS (
    SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE
               AS census_day
    FROM stays
)
SELECT census_day, count(*) FILTER (first_day = census_day) AS admissions,
       count(*) FILTER (last_day = census_day) AS discharges, count(DISTINCT patient_id) AS patients
FROM days LEFT JOIN stays ON census_day BETWEEN first_day AND last_day
GROUP BY census_day
