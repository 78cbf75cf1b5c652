-- Visit rows of the full extract (no update_id) and of the updates, against the gate's cost rule.
-- uses: readable_numbers
SELECT e.*, base.number AS base_number, total.number AS total_number, 'negative_cost' AS rule_name,
       coalesce(base.number < 0 OR total.number < 0, false) AS broken
FROM (FROM raw_encounters UNION ALL BY NAME FROM encounter_updates) e
LEFT JOIN readable_numbers base ON base.text = base_encounter_cost
LEFT JOIN readable_numbers total ON total.text = total_claim_cost
