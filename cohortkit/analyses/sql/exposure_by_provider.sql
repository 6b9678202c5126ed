WITH main_providers AS (
    SELECT patient_id, provider
    FROM qualifying_claims WHERE provider IS NOT NULL AND event_date IS NOT NULL
    GROUP BY patient_id, provider
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id ORDER BY count(DISTINCT event_date) DESC, provider)
)
SELECT provider, count(*) AS patients, count(*) FILTER (WHERE cohort.exposed) AS exposed,
       count(*) FILTER (WHERE cohort.exposed) / count(*) AS exposed_share
FROM cohort LEFT JOIN main_providers USING (patient_id)
GROUP BY provider
