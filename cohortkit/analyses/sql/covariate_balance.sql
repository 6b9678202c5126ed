WITH counts AS (
    SELECT left(code, 3) AS category,
           count(DISTINCT patient_id) FILTER (WHERE exposed) AS exposed_with,
           count(DISTINCT patient_id) FILTER (WHERE NOT exposed) AS unexposed_with
    FROM cohort JOIN slots USING (patient_id)
    WHERE index_date - event_date BETWEEN 1 AND 365 GROUP BY category
),
shares AS (
    SELECT *, exposed_with / (SELECT nullif(count(*), 0) FROM cohort WHERE exposed) AS p,
           unexposed_with / (SELECT nullif(count(*), 0) FROM cohort WHERE NOT exposed) AS q
    FROM counts
)
SELECT category, exposed_with, unexposed_with,
       (p - q) / nullif(sqrt((p * (1 - p) + q * (1 - q)) / 2), 0) AS std_difference
FROM shares
