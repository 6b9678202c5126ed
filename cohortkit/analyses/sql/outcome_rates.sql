WITH outcomes AS (
    SELECT unnest(['infarction', 'stroke', 'heart_failure']) AS outcome
),
followed AS (
    SELECT outcome, index_date, death_date,
           (SELECT min(event_date) FROM listed_diagnoses d
            WHERE d.patient_id = c.patient_id AND list_name = outcome) AS event_day,
           (SELECT min(event_date) FROM study_fills f
            WHERE f.patient_id = c.patient_id AND event_date > index_date) AS first_fill
    FROM outcomes, cohort c LEFT JOIN latest_people USING (patient_id)
),
days AS (
    SELECT outcome, coalesce(day > first_fill, false) AS treated, day, event_day
    FROM (
        SELECT *, unnest(generate_series(
            index_date + 1, least(event_day, death_date, DATE '2010-12-31'), INTERVAL 1 DAY)) AS day
        FROM followed
    )
)
SELECT outcome, treated, count(day) AS person_days,
       count(*) FILTER (WHERE day = event_day) AS events,
       365250 * events / nullif(person_days, 0) AS rate
FROM (SELECT outcome, unnest([false, true]) AS treated FROM outcomes)
LEFT JOIN days USING (outcome, treated)
GROUP BY outcome, treated
