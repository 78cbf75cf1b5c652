-- uses: parsed_observations, observation_plausible_ranges
SELECT patient AS patient_id, o.code, o.units, obs_time, number AS value, low_value, high_value,
       list_filter(
           [number / 10, number * 10, number / 100, number * 100],
           lambda x: x BETWEEN low_value AND high_value AND number NOT IN (999, 9999, 99999)
       )[1] AS suggested_value
FROM parsed_observations o
JOIN observation_plausible_ranges r ON r.code = o.code AND r.units IS NOT DISTINCT FROM o.units
WHERE number NOT BETWEEN low_value AND high_value
