-- uses: parsed_observations
WITH readings AS (
    SELECT patient AS patient_id, code, units, make_timestamp(instant * 1000000) AS latest_at,
           max(number) AS latest_value
    FROM parsed_observations
    WHERE patient IS NOT NULL AND code IS NOT NULL AND number IS NOT NULL AND instant IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(latest_at) OVER series AS previous_at, lag(latest_value) OVER series AS previous_value
FROM readings
WINDOW series AS (PARTITION BY patient_id, code, units ORDER BY latest_at)
QUALIFY lead(latest_at) OVER series IS NULL
