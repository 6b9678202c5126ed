SELECT patient_id, study_year, index_date
FROM yearly_entries e
WHERE EXISTS (
    SELECT 1 FROM study_fills f
    WHERE f.patient_id = e.patient_id AND event_date > index_date AND event_date < end_clamped)
