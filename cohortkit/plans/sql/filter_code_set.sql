SELECT patient_id, fill_id, raw_date, code, supply_days FROM study_fills
