SELECT patient_id, index_date, birth_date, death_date, sex, race, esrd,
       coalesce(age >= 65, false) AS old_enough
FROM cohort_ages WHERE is_latest
