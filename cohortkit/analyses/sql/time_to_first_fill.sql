WITH observed AS (
    SELECT patient_id, index_date, least(death_date, DATE '2010-12-31') AS last_day
    FROM cohort LEFT JOIN latest_people USING (patient_id) WHERE last_day > index_date
),
times AS (
    SELECT CAST(coalesce(min(event_date), last_day) - index_date AS INTEGER) AS follow_day,
           count(event_date) > 0 AS filled
    FROM observed o
    LEFT JOIN study_fills f
        ON f.patient_id = o.patient_id AND event_date > index_date AND event_date <= last_day
    GROUP BY o.patient_id, index_date, last_day
),
days AS (
    SELECT follow_day, (SELECT count(*) FROM times l WHERE l.follow_day >= t.follow_day) AS at_risk,
           count(*) FILTER (WHERE filled) AS events, count(*) FILTER (WHERE NOT filled) AS censored
    FROM times t GROUP BY follow_day
)
SELECT *, product(1 - events / at_risk) OVER (ORDER BY follow_day) AS untreated_share FROM days
