-- uses: diabetes_members, hba1c_readings
SELECT floor((day - first_onset) / 365.25)::INT AS years_from_onset, count(*) AS readings,
       count(DISTINCT patient_id) AS patients, avg(number) AS mean_hba1c
FROM diabetes_members JOIN hba1c_readings USING (patient_id)
WHERE first_onset IS NOT NULL
GROUP BY years_from_onset
