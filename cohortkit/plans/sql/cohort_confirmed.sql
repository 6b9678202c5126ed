WITH days AS (
    SELECT DISTINCT patient_id, event_date, source = 'inpatient' AS stay
    FROM diabetes_claims WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT patient_id, event_date AS confirmed_date, if(stay, 'inpatient', 'two_claims') AS basis,
       (SELECT min(event_date) FROM days e WHERE e.patient_id = d.patient_id) AS first_date
FROM days d
WHERE stay OR EXISTS (
    SELECT 1 FROM days e
    WHERE e.patient_id = d.patient_id AND NOT e.stay
      AND d.event_date - e.event_date BETWEEN 30 AND 365)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY event_date, stay DESC) = 1
