SELECT patient_id, index_date, min(birth_date) AS birth_date,
       max((index_date - birth_date) / 365) AS age
FROM cohort LEFT JOIN people USING (patient_id)
GROUP BY ALL
