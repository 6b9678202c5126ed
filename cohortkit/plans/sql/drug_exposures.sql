SELECT patient_id, event_date, code FROM study_fills
