SELECT patient_id, index_date, last_step,
       CASE WHEN patient_id IS NULL THEN 'no_id'
            WHEN index_date IS NULL THEN 'no_index_date'
            WHEN NOT EXISTS (SELECT 1 FROM study_fills f WHERE f.patient_id = p.patient_id)
                THEN 'no_listed_fill'
            WHEN last_step = 1 THEN 'no_fill_in_window'
            WHEN NOT EXISTS (SELECT 1 FROM people b WHERE b.patient_id = p.patient_id)
                THEN 'no_beneficiary'
            WHEN (SELECT count(birth_date) FROM people b WHERE b.patient_id = p.patient_id) = 0
                THEN 'no_birth_date'
            WHEN last_step = 2 THEN 'too_young'
            ELSE 'included' END AS reason
FROM progress p
