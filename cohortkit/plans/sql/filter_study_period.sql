SELECT source, patient_id, claim_id, raw_date FROM claims WHERE starts_with(raw_date, '2009')
