WITH kept AS (
    SELECT *, source = 'prescription' AS is_fill FROM records
    QUALIFY record_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY source, record_id
        ORDER BY load_date DESC, paid DESC NULLS LAST, patient_id NULLS LAST, event_date NULLS LAST)
),
sums AS (
    SELECT patient_id, index_date,
           sum(paid) FILTER (WHERE NOT is_fill AND event_date < index_date) AS claims_before,
           sum(paid) FILTER (WHERE is_fill AND event_date < index_date) AS fills_before,
           sum(paid) FILTER (WHERE NOT is_fill AND event_date >= index_date) AS claims_after,
           sum(paid) FILTER (WHERE is_fill AND event_date >= index_date) AS fills_after
    FROM cohort JOIN kept USING (patient_id)
    WHERE event_date - index_date BETWEEN -365 AND 364
    GROUP BY ALL
)
SELECT patient_id, index_date, CAST(coalesce(COLUMNS('_before$|_after$'), 0) AS DECIMAL(28, 2))
FROM cohort LEFT JOIN sums USING (patient_id, index_date)
