-- uses: patient_versions
SELECT * EXCLUDE (update_id, extract_date), extract_date AS valid_from, (
    SELECT min(later.extract_date) FROM patient_versions later
    WHERE later.patient_id = v.patient_id
      AND (v.extract_date IS NULL OR later.extract_date > v.extract_date)
) AS valid_to
FROM patient_versions v
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, extract_date
    ORDER BY update_id DESC, first_name, last_name, gender, race, ethnicity, marital_status,
             birth_date, city, state, zip
) = 1
