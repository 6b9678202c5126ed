SELECT patient_id, index_date, event_date, code,
       CAST(event_date - index_date AS INTEGER) AS days_after
FROM cohort JOIN study_fills USING (patient_id)
WHERE event_date > index_date AND event_date < window_end
