WITH keys AS (
    SELECT 'dim_patients' AS table_name, id, count(*) AS row_count,
           count(DISTINCT r) AS distinct_rows
    FROM raw_patients r GROUP BY id
    UNION ALL
    SELECT 'dim_providers', id, count(*), count(DISTINCT r) FROM raw_providers r GROUP BY id
    UNION ALL
    SELECT 'fact_encounters', id, count(*), count(DISTINCT r) FROM raw_encounters r GROUP BY id
)
SELECT table_name, id AS key_value, if(id IS NULL, 'null_key', 'repeated') AS problem,
       row_count, distinct_rows
FROM keys
WHERE id IS NULL OR row_count > 1
