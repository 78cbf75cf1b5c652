-- Raw providers, each with the list of its values that don't fit, as 'column problem'.
SELECT *, list_distinct([
    if(length(id) > 255, 'provider_id too_long', NULL),
    if(length(full_name) > 255, 'name too_long', NULL),
    if(length(speciality) > 255, 'specialty too_long', NULL),
    if(length(organization) > 255, 'organization_id too_long', NULL),
    if(length(city) > 255, 'city too_long', NULL),
    if(length(state) > 255, 'state too_long', NULL)
]) AS misfits
FROM raw_providers
