WITH care AS (
    SELECT patient_id,
           count(DISTINCT event_date) FILTER (WHERE source = 'inpatient') AS inpatient_days,
           count(DISTINCT event_date) FILTER (WHERE source = 'outpatient') AS outpatient_days,
           count(DISTINCT event_date) FILTER (WHERE source = 'carrier') AS carrier_days
    FROM cohort JOIN claims USING (patient_id)
    WHERE index_date - event_date BETWEEN 1 AND 365 GROUP BY patient_id
),
drugs AS (
    SELECT patient_id, count(DISTINCT code) AS products
    FROM cohort JOIN fills USING (patient_id)
    WHERE index_date - event_date BETWEEN 1 AND 365 GROUP BY patient_id
),
illnesses AS (
    SELECT patient_id, count(DISTINCT list_name) AS condition_count,
           string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS conditions
    FROM cohort JOIN listed_diagnoses USING (patient_id)
    WHERE index_date - event_date BETWEEN 1 AND 365 GROUP BY patient_id
)
SELECT patient_id, index_date,
       CAST(coalesce(COLUMNS('_days$|^products$|^condition_count$'), 0) AS INTEGER),
       coalesce(conditions, '') AS conditions
FROM cohort
LEFT JOIN care USING (patient_id)
LEFT JOIN drugs USING (patient_id)
LEFT JOIN illnesses USING (patient_id)
