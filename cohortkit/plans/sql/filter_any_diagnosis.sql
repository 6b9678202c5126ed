SELECT source, patient_id, claim_id, raw_date, provider, paid FROM qualifying_claims
