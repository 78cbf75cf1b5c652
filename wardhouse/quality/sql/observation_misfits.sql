-- Raw observations, each with the list of its values that don't fit, as 'column problem'.
SELECT *, list_distinct([
    if(length(patient) > 255, 'patient_id too_long', NULL),
    if(length(encounter) > 255, 'encounter_id too_long', NULL),
    if(length(code) > 255, 'observation_code too_long', NULL),
    if(obs_type = 'text' AND length(obs_value) > 255, 'text_value too_long', NULL),
    if(length(units) > 50, 'units too_long', NULL)
]) AS misfits
FROM raw_observations
