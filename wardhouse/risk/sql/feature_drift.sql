-- uses: patient_batches
WITH features(feature) AS (
    VALUES ('total_cost'), ('encounter_count'), ('age')
), cells AS (
    SELECT batch, unnest(['total_cost', 'encounter_count', 'age']) AS feature,
           unnest([total_cost, encounter_count, age]) AS x
    FROM patient_batches
), moments AS (
    SELECT feature,
           avg(x) FILTER (batch = 'training') AS training_mean,
           stddev_pop(x) FILTER (batch = 'training') AS training_deviation,
           avg(x) FILTER (batch = 'later') AS batch_mean,
           stddev_pop(x) FILTER (batch = 'later') AS batch_deviation,
           (batch_mean - training_mean) / if(training_deviation = 0, 1, training_deviation) AS shift
    FROM features LEFT JOIN cells USING (feature)
    GROUP BY feature
)
SELECT * EXCLUDE (shift), if(abs(shift) < 1e-9, 0, shift) AS mean_shift FROM moments
