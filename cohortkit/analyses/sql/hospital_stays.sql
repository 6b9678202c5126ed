WITH covered AS (
    SELECT patient_id, day, bool_or(with_diabetes) AS with_diabetes,
           day - CAST(row_number() OVER (PARTITION BY patient_id ORDER BY day) AS INTEGER) AS run
    FROM (
        SELECT patient_id, with_diabetes, CAST(unnest(generate_series(
            event_date, greatest(event_date, thru_date), INTERVAL 1 DAY)) AS DATE) AS day
        FROM (SELECT *, false AS with_diabetes FROM claims
              UNION ALL SELECT *, true FROM diabetes_claims)
        WHERE source = 'inpatient' AND patient_id IS NOT NULL
    )
    GROUP BY patient_id, day
),
stays AS (
    SELECT patient_id, min(day) AS admit_date, max(day) AS discharge_date,
           bool_or(with_diabetes) AS with_diabetes
    FROM covered GROUP BY patient_id, run
)
SELECT *, EXISTS (
    SELECT 1 FROM stays later
    WHERE later.patient_id = s.patient_id AND later.admit_date - s.discharge_date BETWEEN 1 AND 30
) AS readmitted
FROM stays s
