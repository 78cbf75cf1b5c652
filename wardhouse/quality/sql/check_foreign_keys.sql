-- uses: fact_encounters, unnumbered_conditions, unnumbered_observations
-- uses: dim_date, dim_clinical_codes
WITH parents(column_name, parent_table) AS (
    VALUES ('patient_id', 'dim_patients'), ('provider_id', 'dim_providers'),
           ('encounter_id', 'fact_encounters'), ('start_date_id', 'dim_date'),
           ('stop_date_id', 'dim_date'), ('date_id', 'dim_date'),
           ('condition_code', 'dim_clinical_codes'), ('observation_code', 'dim_clinical_codes')
), links(table_name, columns) AS (
    VALUES ('fact_encounters', ['patient_id', 'provider_id', 'start_date_id', 'stop_date_id']),
           ('fact_conditions', ['patient_id', 'encounter_id', 'start_date_id', 'condition_code']),
           ('fact_observations', ['patient_id', 'encounter_id', 'date_id', 'observation_code'])
), children(table_name, cells) AS (
    SELECT 'fact_encounters', [patient_id, provider_id, start_date_id::TEXT, stop_date_id::TEXT]
    FROM fact_encounters
    UNION ALL
    SELECT 'fact_conditions', [patient_id, encounter_id, start_date_id::TEXT, condition_code]
    FROM unnumbered_conditions
    UNION ALL
    SELECT 'fact_observations', [patient_id, encounter_id, date_id::TEXT, observation_code]
    FROM unnumbered_observations
), keys(owner, key) AS (
    SELECT 'dim_patients', id FROM raw_patients
    UNION SELECT 'dim_providers', id FROM raw_providers
    UNION SELECT 'fact_encounters', id FROM raw_encounters
    UNION SELECT 'dim_date', date_id::TEXT FROM dim_date
    UNION SELECT 'dim_clinical_codes', code FROM dim_clinical_codes
), cells AS (
    SELECT table_name, unnest(columns) AS column_name, unnest(cells) AS cell
    FROM links LEFT JOIN children USING (table_name)
)
SELECT table_name, column_name, parent_table, count(cell) AS checked_rows,
       count(cell) FILTER (key IS NULL) AS orphan_rows,
       count(DISTINCT cell) FILTER (key IS NULL) AS orphan_values
FROM cells JOIN parents USING (column_name)
LEFT JOIN keys ON owner = parent_table AND key = cell
GROUP BY ALL
