SELECT patient_id, event_date, source, slot, claim_id, code
FROM slots
WHERE starts_with(raw_date, '2009') AND starts_with(code, '250') AND slot != 'line_icd9_dgns_cd_12'
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id
    ORDER BY event_date NULLS LAST, source_no,
             starts_with(slot, 'line'), CAST('0' || regexp_extract(slot, '[0-9]*$') AS INTEGER),
             claim_id NULLS LAST, code)
