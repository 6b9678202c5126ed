SELECT source, claim_id, patient_id, event_date, paid, load_date,
       min(load_date) OVER (PARTITION BY source, claim_id) AS first_load_date
FROM claims
WHERE claim_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY source, claim_id
    ORDER BY load_date DESC, paid DESC NULLS LAST, patient_id NULLS LAST, event_date NULLS LAST)
