SELECT patient_id, event_date,
       max(claim_day) FILTER (WHERE claim_day <= event_date) AS prior_date,
       min(claim_day) FILTER (WHERE claim_day > event_date) AS next_date,
       CAST(event_date - prior_date AS INTEGER) AS days_since
FROM (SELECT DISTINCT patient_id, event_date FROM study_fills)
LEFT JOIN (SELECT DISTINCT patient_id, event_date AS claim_day FROM diabetes_claims)
    USING (patient_id)
WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY patient_id, event_date
