SELECT patient_id, index_date, min(birth_date) AS birth_date, max(age) AS age
FROM cohort LEFT JOIN cohort_ages USING (patient_id, index_date)
GROUP BY ALL
