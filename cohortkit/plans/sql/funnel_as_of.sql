WITH quarters AS (
    SELECT last_day(make_date(2009 + range // 4, 3 + range % 4 * 3, 1)) AS as_of FROM range(12)
),
indexed AS (
    SELECT as_of, patient_id, min(event_date) AS index_date
    FROM quarters JOIN qualifying_claims ON load_date <= as_of
    GROUP BY ALL
),
placed AS (
    SELECT as_of, last_step, EXISTS (
        SELECT 1 FROM study_fills f
        WHERE f.patient_id = i.patient_id AND f.load_date <= i.as_of
          AND f.event_date > i.index_date AND f.event_date < i.index_date + INTERVAL 12 MONTH
    ) AS filled
    FROM indexed i LEFT JOIN steps_from_day USING (patient_id, index_date)
)
SELECT as_of, count(filled) AS diagnosed, count(*) FILTER (WHERE filled) AS exposed,
       count(*) FILTER (WHERE filled AND last_step = 3) AS aged
FROM quarters LEFT JOIN placed USING (as_of)
GROUP BY as_of
