-- uses: scored_cases
SELECT patient_id, label, risk_score FROM scored_cases WHERE model = 'readmission'
