SELECT patient_id, study_year, index_date, end_rollover AS window_end FROM yearly_entries
