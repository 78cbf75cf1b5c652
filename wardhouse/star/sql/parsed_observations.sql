-- Raw observations with their day, their instant and, if they are numeric, their number.
-- uses: readable_times, readable_numbers
SELECT raw_observations.*, day, instant, if(obs_type = 'numeric', number, NULL) AS number
FROM raw_observations
LEFT JOIN readable_times taken ON taken.text = obs_time
LEFT JOIN readable_numbers result ON result.text = obs_value
