-- Raw patients, each with the list of its values that don't fit, as 'column problem'.
-- uses: readable_times
SELECT p.*, coalesce(day > DATE '2025-01-01', false) AS fails_gate, list_distinct([
    if(length(id) > 255, 'patient_id too_long', NULL),
    if(length(first_name) > 255, 'first_name too_long', NULL),
    if(length(last_name) > 255, 'last_name too_long', NULL),
    if(length(gender) > 50, 'gender too_long', NULL),
    if(length(race) > 100, 'race too_long', NULL),
    if(length(ethnicity) > 100, 'ethnicity too_long', NULL),
    if(length(marital) > 50, 'marital_status too_long', NULL),
    if(length(city) > 255, 'city too_long', NULL),
    if(length(state) > 255, 'state too_long', NULL),
    if(length(zip) > if(ends_with(zip, '.0'), 52, 50), 'zip too_long', NULL),
    if(birthdate IS NOT NULL AND day IS NULL, 'birth_date unreadable', NULL)
]) AS misfits
FROM raw_patients p LEFT JOIN readable_times ON text = birthdate
