-- One row per provider id, with the least of its specialties and employers.
SELECT id AS provider_id, min(speciality) AS specialty, min(organization) AS organization_id
FROM raw_providers
WHERE id IS NOT NULL
GROUP BY id
