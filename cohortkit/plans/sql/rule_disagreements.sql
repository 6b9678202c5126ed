SELECT patient_id, m.last_step AS main_step, t.last_step AS alternate_step
FROM progress m JOIN text_progress t USING (patient_id)
WHERE patient_id != '' AND m.last_step != t.last_step
