SELECT patient_id, min(event_date) AS index_date FROM qualifying_claims GROUP BY patient_id
