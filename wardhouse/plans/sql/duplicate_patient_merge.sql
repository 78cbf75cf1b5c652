-- uses: dim_patients, duplicate_patient_clusters, fact_encounters
WITH people AS (
    SELECT patient_id, first_name, last_name, birth_date, zip, cluster_size AS merged_ids
    FROM dim_patients JOIN duplicate_patient_clusters USING (patient_id)
    QUALIFY row_number() OVER (
        PARTITION BY person_id
        ORDER BY patient_id, first_name, last_name, gender, race, ethnicity, marital_status,
                 birth_date, city, state, zip
    ) = 1
), facts AS (
    SELECT person_id, kind, total_cost
    FROM (
        SELECT patient_id, 'visit' AS kind, total_cost FROM fact_encounters
        UNION ALL SELECT patient, 'diagnosis', NULL FROM raw_conditions
        UNION ALL SELECT patient, 'observation', NULL FROM raw_observations
    ) JOIN duplicate_patient_clusters USING (patient_id)
)
SELECT people.*, count(*) FILTER (kind = 'visit') AS visits,
       count(*) FILTER (kind = 'diagnosis') AS diagnoses,
       count(*) FILTER (kind = 'observation') AS observations,
       coalesce(sum(total_cost), 0)::DECIMAL(20, 2) AS total_cost
FROM people LEFT JOIN facts ON person_id = patient_id
GROUP BY ALL
