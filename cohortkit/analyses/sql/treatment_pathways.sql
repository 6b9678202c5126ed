WITH starts AS (
    SELECT patient_id, list_name, min(event_date) AS day
    FROM cohort JOIN listed_fills USING (patient_id)
    WHERE event_date > index_date
      AND list_name IN ('insulin', 'lovastatin', 'metformin', 'other_statin', 'sulfonylurea')
    GROUP BY ALL
),
pathways AS (
    SELECT patient_id, string_agg(names, '>' ORDER BY day) AS pathway
    FROM (SELECT patient_id, day, string_agg(list_name, '+' ORDER BY list_name) AS names
          FROM starts GROUP BY ALL)
    GROUP BY patient_id
)
SELECT coalesce(pathway, 'none') AS pathway, count(*) AS patients,
       count(*) / (SELECT count(*) FROM cohort) AS cohort_share
FROM cohort LEFT JOIN pathways USING (patient_id)
GROUP BY 1
