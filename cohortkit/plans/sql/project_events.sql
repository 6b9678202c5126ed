SELECT source, patient_id, record_id, event_date, paid, load_date FROM records
