SELECT DISTINCT patient_id, index_date, event_date, window_end
FROM cohort JOIN study_fills USING (patient_id)
WHERE event_date > index_date AND event_date < window_end
