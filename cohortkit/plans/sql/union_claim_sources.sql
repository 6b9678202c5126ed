SELECT source, patient_id, claim_id, raw_date, event_date FROM qualifying_claims
