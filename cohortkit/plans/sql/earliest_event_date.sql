SELECT patient_id, min(event_date) AS first_date FROM diabetes_claims GROUP BY patient_id
