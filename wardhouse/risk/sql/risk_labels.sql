-- uses: patient_features
SELECT *, 1 / (1 + exp(5 - 0.05 * age - 0.1 * encounter_count - 0.0001 * total_cost)) AS propensity,
       ((('0x' || md5(concat('42:', patient_id))[:8])::BIGINT + 0.5) / 4294967296 < propensity)::INT
           AS label
FROM patient_features
