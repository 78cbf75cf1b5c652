-- uses: score_patients, unnumbered_conditions, diabetes_codes
SELECT DISTINCT patient_id, first_name, last_name, gender,
       year(age(DATE '2025-01-01', birth_date))::INT AS age, city, state, risk_score,
       description AS diagnosis, start_date_id
FROM score_patients
JOIN unnumbered_conditions USING (patient_id)
JOIN diabetes_codes ON code = condition_code
