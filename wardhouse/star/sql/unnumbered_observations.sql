-- The measurement fact without its surrogate key.
-- uses: parsed_observations
SELECT patient AS patient_id, encounter AS encounter_id,
       coalesce(strftime(day, '%Y%m%d')::INT, 19000101) AS date_id, code AS observation_code,
       number AS numeric_value, if(obs_type = 'text', obs_value, NULL) AS text_value, units
FROM parsed_observations
