WITH wider AS (
    SELECT patient_id, coalesce(last_step, 1) AS step_after
    FROM (
        SELECT patient_id, min(event_date) AS index_date FROM slots
        WHERE starts_with(raw_date, '2009') AND starts_with(code, '250') GROUP BY ALL
    )
    LEFT JOIN steps_from_day USING (patient_id, index_date)
),
moves AS (
    SELECT coalesce(last_step, 0) AS step_before, step_after
    FROM wider LEFT JOIN progress ON wider.patient_id IS NOT DISTINCT FROM progress.patient_id
)
SELECT step,
       (SELECT count(*) FROM moves WHERE step_before >= step) AS patients,
       (SELECT count(*) FROM moves WHERE step_after >= step) AS patients_all_slots,
       (SELECT count(*) FROM moves WHERE step_before < step AND step_after >= step) AS gained,
       (SELECT count(*) FROM moves WHERE step_before >= step AND step_after < step) AS lost
FROM (VALUES (1), (2), (3)) steps(step)
