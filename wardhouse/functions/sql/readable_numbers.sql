-- Every readable number in the extract, as a double and, if it fits, in cents.
WITH texts AS (
    SELECT obs_value AS text FROM raw_observations
    UNION SELECT unnest([base_encounter_cost, total_claim_cost]) FROM raw_encounters
    UNION SELECT unnest([base_encounter_cost, total_claim_cost]) FROM encounter_updates
), numbers AS (
    SELECT text, try_cast(text AS DOUBLE) AS number,
           if(number = 0, 0, round(try_cast(text AS DECIMAL(38, 24)), 2)) AS cents
    FROM texts
    WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
SELECT text, number, CAST(if(abs(cents) < 100000000, cents, NULL) AS DECIMAL(10, 2)) AS cost
FROM numbers
WHERE isfinite(number)
