-- uses: parsed_observations
SELECT code, if(obs_type = 'numeric', 'unreadable_number', 'other_type') AS reason,
       count(*) AS lost_rows, min(obs_value) AS least_value, count(*) / min(code_rows) AS lost_share
FROM (SELECT *, count(*) OVER (PARTITION BY code) AS code_rows FROM parsed_observations)
WHERE obs_value IS NOT NULL AND number IS NULL AND obs_type IS DISTINCT FROM 'text'
GROUP BY code, reason
