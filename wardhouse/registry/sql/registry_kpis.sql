-- uses: diabetes_registry
SELECT state, gender, count(DISTINCT patient_id) AS patients, avg(age) AS mean_age,
       avg(risk_score) AS mean_risk
FROM (SELECT DISTINCT patient_id, state, gender, age, risk_score FROM diabetes_registry)
GROUP BY state, gender
