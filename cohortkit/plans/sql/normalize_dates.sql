SELECT source, patient_id, claim_id, raw_date, clm_thru_dt AS raw_thru_date,
       event_date AS from_date, thru_date
FROM claims
