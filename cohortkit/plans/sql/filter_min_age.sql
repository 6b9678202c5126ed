SELECT patient_id, index_date, max(age) AS age FROM cohort_ages WHERE age >= 65 GROUP BY ALL
