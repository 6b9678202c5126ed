SELECT source, patient_id, claim_id, event_date, slot, code FROM slots
