WITH stored AS (
    SELECT patient_id, index_date, if(EXISTS (
        SELECT 1 FROM study_fills f
        WHERE f.patient_id = i.patient_id AND f.load_date <= DATE '2010-06-30'
          AND f.event_date > i.index_date AND f.event_date < i.index_date + INTERVAL 12 MONTH
    ), last_step, 1) AS last_step
    FROM (
        SELECT patient_id, min(event_date) AS index_date FROM qualifying_claims
        WHERE load_date <= DATE '2010-06-30' GROUP BY patient_id
    ) i
    LEFT JOIN steps_from_day USING (patient_id, index_date)
)
SELECT p.patient_id, s.index_date AS old_index_date, coalesce(s.last_step, 0) AS old_step,
       p.index_date, p.last_step,
       CASE WHEN s.last_step IS NULL THEN 'new'
            WHEN s.last_step != p.last_step OR s.index_date IS DISTINCT FROM p.index_date
                THEN 'changed'
            ELSE 'same' END AS change_kind
FROM progress p LEFT JOIN stored s ON s.patient_id IS NOT DISTINCT FROM p.patient_id
