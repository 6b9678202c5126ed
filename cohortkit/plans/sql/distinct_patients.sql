SELECT DISTINCT patient_id FROM claims
