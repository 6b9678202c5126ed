WITH starts AS (
    SELECT patient_id, min(event_date) AS start_date FROM study_fills
    WHERE patient_id IS NOT NULL GROUP BY patient_id
    HAVING start_date BETWEEN DATE '2008-01-01' + 360 AND DATE '2010-12-31' - 180
),
onsets AS (
    SELECT list_name, patient_id, min(event_date) AS onset FROM listed_diagnoses
    WHERE patient_id IS NOT NULL GROUP BY list_name, patient_id
),
pairs AS (
    SELECT list_name, onset - start_date AS gap, o.patient_id = s.patient_id AS is_own
    FROM onsets o JOIN starts s ON onset BETWEEN start_date - 180 AND start_date + 180
),
counts AS (
    SELECT list_name, count(*) FILTER (WHERE is_own AND gap > 0) AS drug_first,
           count(*) FILTER (WHERE is_own AND gap < 0) AS condition_first,
           count(*) FILTER (WHERE gap > 0) / nullif(count(*) FILTER (WHERE gap < 0), 0) AS null_ratio,
           1.9599639845400536e0 AS z,
           nullif(drug_first + condition_first, 0) AS n,
           z * sqrt(drug_first * condition_first / n + z * z / 4) AS spread
    FROM (SELECT DISTINCT list_name FROM diagnosis_lists) LEFT JOIN pairs USING (list_name)
    GROUP BY list_name
)
SELECT list_name, drug_first, condition_first,
       drug_first / nullif(condition_first, 0) AS crude_ratio, null_ratio,
       crude_ratio / nullif(null_ratio, 0) AS sequence_ratio,
       (drug_first + (z * z / 2 - spread)) / (condition_first + (z * z / 2 + spread))
           / nullif(null_ratio, 0) AS ci_low,
       (drug_first + (z * z / 2 + spread)) / (nullif(condition_first, 0) + (z * z / 2 - spread))
           / nullif(null_ratio, 0) AS ci_high
FROM counts
