-- uses: patient_features
WITH scaled AS (
    SELECT patient_id,
           (total_cost - avg(total_cost) OVER ())
               / coalesce(nullif(stddev_pop(total_cost) OVER (), 0), 1) AS cost,
           (encounter_count - avg(encounter_count) OVER ())
               / coalesce(nullif(stddev_pop(encounter_count) OVER (), 0), 1) AS visits,
           (age - avg(age) OVER ()) / coalesce(nullif(stddev_pop(age) OVER (), 0), 1) AS years
    FROM patient_features
)
SELECT patient_id, if(abs(cost) < 1e-9, 0, cost) AS scaled_cost,
       if(abs(visits) < 1e-9, 0, visits) AS scaled_count,
       if(abs(years) < 1e-9, 0, years) AS scaled_age
FROM scaled
