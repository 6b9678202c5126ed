SELECT DISTINCT patient_id FROM qualifying_claims
