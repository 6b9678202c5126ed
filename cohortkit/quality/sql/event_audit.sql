WITH copies AS (
    SELECT source, list_sort(list(load_date))[2:] AS later_loads
    FROM (SELECT source, load_date, [*COLUMNS(* EXCLUDE (source_no, load_date))] AS content
          FROM raw_claims
          UNION ALL
          SELECT 'prescription', load_date, [*COLUMNS(* EXCLUDE load_date)] FROM prescription)
    GROUP BY source, content
),
repeats AS (
    SELECT source, CAST(date_trunc('month', load_date) AS DATE) AS load_month, count(*) AS repeated
    FROM (SELECT source, unnest(later_loads) AS load_date FROM copies)
    GROUP BY ALL
),
faults AS (
    SELECT source, CAST(date_trunc('month', load_date) AS DATE) AS load_month,
           count(*) AS row_count,
           count(*) FILTER (WHERE patient_id IS NULL) AS no_patient,
           count(patient_id) FILTER (WHERE row_seq IS NULL) AS unknown_patient,
           count(*) FILTER (WHERE event_date IS NULL) AS bad_date,
           count(*) FILTER (WHERE event_date > death_date) AS after_death,
           count(*) FILTER (WHERE event_date > load_date) AS future_date,
           count(*) FILTER (WHERE load_date - event_date > 90) AS late
    FROM records LEFT JOIN latest_people USING (patient_id)
    GROUP BY ALL
)
SELECT source, load_month, row_count, coalesce(repeated, 0) AS repeated, no_patient,
       unknown_patient, bad_date, after_death, future_date, late
FROM faults LEFT JOIN repeats USING (source, load_month)
