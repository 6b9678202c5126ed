SELECT row_seq, patient_id, index_date, birth_date, age,
       (index_date - birth_date) / 365 AS age_days365
FROM cohort_ages
