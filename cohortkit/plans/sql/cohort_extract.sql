SELECT patient_id, index_date, source, record_id, event_date,
       CAST(event_date - index_date AS INTEGER) AS day_offset
FROM progress JOIN records USING (patient_id)
WHERE last_step = 3 AND abs(event_date - index_date) <= 365
