-- uses: parsed_visits, score_patients
SELECT v.* EXCLUDE (start_day, stop_day, start_at, stop_at), stop_at - start_at AS duration_seconds,
       (SELECT max(risk_score) FROM score_patients p WHERE p.patient_id = v.patient_id)
           AS risk_score
FROM parsed_visits v
