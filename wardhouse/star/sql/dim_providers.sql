SELECT id AS provider_id, full_name AS name, speciality AS specialty,
       organization AS organization_id, city, state
FROM raw_providers
