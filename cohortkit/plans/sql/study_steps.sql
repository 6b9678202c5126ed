-- The default study, as common table expressions over the typed inputs.
diabetes_claims AS (
    SELECT * FROM claims
    WHERE list_contains(
        [left(code, 3) FOR code IN
            [*COLUMNS(lambda c: c LIKE '%icd9_dgns_cd%' AND c != 'line_icd9_dgns_cd_12')]],
        '250')
),
qualifying_claims AS (
    SELECT * FROM diabetes_claims WHERE starts_with(raw_date, '2009')
),
study_fills AS (
    SELECT * FROM listed_fills WHERE list_name = 'lovastatin'
),
-- Dates as yyyyMMdd numbers differ by 10,000 for each completed year.
birth_numbers AS (
    SELECT *, CAST(strftime(birth_date, '%Y%m%d') AS INTEGER) AS birth_number FROM people
),
-- The step that a patient would reach from each day that could be their index date.
steps_from_day AS (
    SELECT patient_id, index_date,
           CASE WHEN NOT EXISTS (
                    SELECT 1 FROM study_fills f
                    WHERE f.patient_id = d.patient_id AND f.event_date > d.index_date
                      AND f.event_date < d.index_date + INTERVAL 12 MONTH) THEN 1
                WHEN NOT EXISTS (
                    SELECT 1 FROM birth_numbers b
                    WHERE b.patient_id = d.patient_id
                      AND d.index_number - b.birth_number >= 65 * 10000) THEN 2
                ELSE 3 END AS last_step
    FROM (
        SELECT DISTINCT patient_id, event_date AS index_date,
               CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS index_number
        FROM claims WHERE year(event_date) = 2009
    ) d
),
progress AS (
    SELECT patient_id, index_date, coalesce(last_step, 1) AS last_step
    FROM (SELECT patient_id, min(event_date) AS index_date FROM qualifying_claims GROUP BY ALL)
    LEFT JOIN steps_from_day USING (patient_id, index_date)
),
cohort AS (
    SELECT *, last_step >= 2 AS exposed,
           CAST(index_date + INTERVAL 12 MONTH AS DATE) AS window_end,
           CAST(strftime(index_date, '%Y%m%d') AS INTEGER) AS index_number
    FROM progress WHERE patient_id IS NOT NULL AND index_date IS NOT NULL
),
cohort_ages AS (
    SELECT *, CAST(trunc((index_number - birth_number) / 10000) AS INTEGER) AS age,
           row_seq = max(row_seq) OVER (PARTITION BY patient_id) AS is_latest
    FROM cohort JOIN birth_numbers USING (patient_id)
),
yearly_entries AS (
    SELECT patient_id, CAST(year(event_date) AS INTEGER) AS study_year,
           min(event_date) AS index_date,
           CAST(index_date + INTERVAL 12 MONTH AS DATE) AS end_clamped,
           end_clamped + CAST(strftime(index_date, '%m%d') = '0229' AS INTEGER) AS end_rollover
    FROM diabetes_claims WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY patient_id, study_year
),
text_progress AS (
    SELECT patient_id,
           CASE WHEN NOT EXISTS (
                    SELECT 1 FROM fills f JOIN drug_lists l ON l.code = coalesce(f.code, '')
                    WHERE l.list_name = 'lovastatin'
                      AND coalesce(f.patient_id, '') = d.patient_id AND f.raw_date > d.raw_index
                      AND f.raw_date < '2010' || substr(d.raw_index, 5)) THEN 1
                WHEN i.value - (
                    SELECT birth_date FROM people p WHERE coalesce(p.patient_id, '') = d.patient_id
                    ORDER BY row_seq DESC LIMIT 1) >= 65 * 365 THEN 3
                ELSE 2 END AS last_step
    FROM (
        SELECT coalesce(patient_id, '') AS patient_id, min(raw_date) AS raw_index
        FROM qualifying_claims GROUP BY 1
    ) d
    LEFT JOIN readable_dates i ON i.raw = d.raw_index
)
