SELECT patient_id, index_date, first_seen
FROM cohort c
JOIN (
    SELECT patient_id, min(event_date) AS first_seen FROM records
    WHERE event_date >= DATE '2008-01-01' GROUP BY patient_id
) USING (patient_id)
WHERE index_date - first_seen >= 365 AND NOT EXISTS (
    SELECT 1 FROM diabetes_claims d
    WHERE d.patient_id = c.patient_id AND c.index_date - d.event_date BETWEEN 1 AND 365)
