-- uses: diabetes_members, hba1c_readings
SELECT patient_id, count(number) AS readings, make_timestamp(max(instant) * 1000000) AS measured_at,
       first(number ORDER BY instant DESC, number DESC) AS hba1c,
       (DATE '2025-01-01' - measured_at::DATE)::INT AS days_since
FROM diabetes_members
LEFT JOIN (SELECT DISTINCT patient_id, instant, number FROM hba1c_readings) USING (patient_id)
GROUP BY patient_id
