SELECT source, patient_id, claim_id, event_date, slot, code
FROM slots
WHERE starts_with(raw_date, '2009') AND starts_with(code, '250') AND slot != 'line_icd9_dgns_cd_12'
