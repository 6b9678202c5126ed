WITH RECURSIVE supplies AS (
    SELECT patient_id, window_end, event_date, max(supply_days) AS supply,
           row_number() OVER (PARTITION BY patient_id ORDER BY event_date) AS fill_no
    FROM cohort JOIN study_fills USING (patient_id)
    WHERE event_date > index_date AND event_date < window_end AND supply_days IS NOT NULL
    GROUP BY patient_id, window_end, event_date
),
-- A fill is first used on its date, or when the fill before it runs out.
used AS (
    SELECT *, event_date AS used_from FROM supplies WHERE fill_no = 1
    UNION ALL
    SELECT s.*, greatest(s.event_date, u.used_from + u.supply)
    FROM used u JOIN supplies s ON s.patient_id = u.patient_id AND s.fill_no = u.fill_no + 1
)
SELECT patient_id, min(event_date) AS first_fill,
       CAST(window_end - first_fill AS INTEGER) AS period_days,
       CAST(sum(greatest(0, least(supply, window_end - used_from))) AS INTEGER) AS covered_days,
       covered_days / period_days AS covered_share
FROM used GROUP BY patient_id, window_end
