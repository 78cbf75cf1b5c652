-- uses: patient_batches
SELECT patient_id, total_cost, encounter_count, age FROM patient_batches WHERE batch = 'training'
