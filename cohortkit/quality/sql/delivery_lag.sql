WITH first_arrivals AS (
    SELECT source, event_date, min(load_date) AS load_date
    FROM records WHERE record_id IS NOT NULL GROUP BY source, event_date, record_id
    UNION ALL
    SELECT source, event_date, min(load_date)
    FROM records WHERE record_id IS NULL GROUP BY source, event_date, patient_id, paid
)
SELECT source, CAST(date_diff('month', event_date, load_date) AS INTEGER) AS lag_months,
       count(*) AS records,
       sum(count(*)) OVER (PARTITION BY source ORDER BY lag_months)
           / sum(count(*)) OVER (PARTITION BY source) AS share_so_far
FROM first_arrivals
WHERE event_date BETWEEN DATE '2008-01-01' AND least(DATE '2010-12-31', load_date)
GROUP BY source, lag_months
