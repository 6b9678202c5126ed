-- The step that each patient reaches in each row of the studies table.
batch_progress AS (
    SELECT study_id, patient_id,
           CASE WHEN NOT EXISTS (
                    SELECT 1 FROM listed_fills f
                    WHERE f.patient_id = d.patient_id AND f.list_name = d.drug_list
                      AND f.event_date > d.index_date
                      AND f.event_date < d.index_date + to_months(d.window_months)) THEN 1
                WHEN NOT EXISTS (
                    SELECT 1 FROM birth_numbers b
                    WHERE b.patient_id = d.patient_id AND b.birth_date <= d.index_date
                      AND (CAST(strftime(d.index_date, '%Y%m%d') AS INTEGER) - b.birth_number)
                          // 10000 >= d.min_age) THEN 2
                ELSE 3 END AS last_step
    FROM (
        SELECT studies.*, patient_id, min(event_date) AS index_date
        FROM studies JOIN listed_diagnoses ON list_name = diagnosis_list
        WHERE starts_with(raw_date, period_prefix) AND slot != 'line_icd9_dgns_cd_12'
        GROUP BY ALL
    ) d
)
