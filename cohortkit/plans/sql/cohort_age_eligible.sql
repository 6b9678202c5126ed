SELECT patient_id, index_date FROM progress WHERE last_step = 3
