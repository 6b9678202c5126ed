WITH RECURSIVE days AS (
    SELECT DISTINCT patient_id, event_date FROM diabetes_claims
    WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
),
entries AS (
    SELECT patient_id, 1 AS entry_no, min(event_date) AS index_date FROM days GROUP BY patient_id
    UNION ALL
    SELECT patient_id, entry_no + 1, min(event_date)
    FROM entries JOIN days USING (patient_id)
    WHERE event_date >= index_date + INTERVAL 12 MONTH
    GROUP BY patient_id, entry_no
)
SELECT *, CAST(index_date + INTERVAL 12 MONTH AS DATE) AS window_end, EXISTS (
    SELECT 1 FROM study_fills f
    WHERE f.patient_id = e.patient_id
      AND event_date > index_date AND event_date < index_date + INTERVAL 12 MONTH
) AS exposed
FROM entries e
