-- uses: dim_patients, diabetes_members
SELECT state,
       if(birth_date <= DATE '2025-01-01',
          year(age(DATE '2025-01-01', birth_date)) // 10 * 10, NULL)::INT AS age_band,
       count(DISTINCT p.patient_id) AS patients, count(DISTINCT m.patient_id) AS members,
       members / patients AS prevalence
FROM dim_patients p LEFT JOIN diabetes_members m ON m.patient_id = p.patient_id
WHERE p.patient_id IS NOT NULL
GROUP BY state, age_band
