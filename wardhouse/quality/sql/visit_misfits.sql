-- Raw visits, each with the list of its values that don't fit, as 'column problem'.
-- uses: readable_numbers
SELECT e.*, coalesce(base.number < 0 OR total.number < 0, false) AS fails_gate, list_distinct([
    if(length(id) > 255, 'encounter_id too_long', NULL),
    if(length(patient) > 255, 'patient_id too_long', NULL),
    if(length(provider) > 255, 'provider_id too_long', NULL),
    if(length(encounterclass) > 100, 'encounter_class too_long', NULL),
    if(length(reasoncode) > 255, 'reason_code too_long', NULL),
    if(base_encounter_cost IS NOT NULL AND base.number IS NULL, 'base_cost unreadable', NULL),
    if(total_claim_cost IS NOT NULL AND total.number IS NULL, 'total_cost unreadable', NULL),
    if(base.number IS NOT NULL AND base.cost IS NULL, 'base_cost out_of_range', NULL),
    if(total.number IS NOT NULL AND total.cost IS NULL, 'total_cost out_of_range', NULL)
]) AS misfits
FROM raw_encounters e
LEFT JOIN readable_numbers base ON base.text = base_encounter_cost
LEFT JOIN readable_numbers total ON total.text = total_claim_cost
