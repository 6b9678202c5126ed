WITH observed AS (
    SELECT patient_id, index_date, death_date,
           index_date + CAST(unnest(range(least(death_date, DATE '2010-12-31') - index_date + 1))
                             AS INTEGER) AS day
    FROM cohort LEFT JOIN latest_people USING (patient_id)
),
described AS (
    SELECT *, CAST(date_trunc('month', day) AS DATE) AS panel_month,
           EXISTS (FROM claims c WHERE c.patient_id = o.patient_id AND c.event_date = o.day) AS claimed,
           EXISTS (FROM claims c WHERE c.patient_id = o.patient_id AND c.source = 'inpatient'
                   AND o.day BETWEEN c.event_date AND greatest(c.event_date, c.thru_date)) AS admitted,
           EXISTS (FROM study_fills f WHERE f.patient_id = o.patient_id
                   AND o.day BETWEEN f.event_date AND f.event_date + f.supply_days - 1) AS covered
    FROM observed o
),
months AS (
    SELECT patient_id, panel_month, index_date, CAST(count(*) AS INTEGER) AS observed_days,
           CAST(count(*) FILTER (claimed) AS INTEGER) AS claim_days,
           CAST(count(*) FILTER (admitted) AS INTEGER) AS hospital_days,
           CAST(count(*) FILTER (covered) AS INTEGER) AS covered_days,
           coalesce(bool_or(day = death_date), false) AS died
    FROM described GROUP BY patient_id, panel_month, index_date
)
SELECT * EXCLUDE (died),
       (SELECT CAST(count(DISTINCT list_name) AS INTEGER) FROM listed_diagnoses d
        WHERE d.patient_id = m.patient_id AND d.event_date < m.panel_month) AS prior_conditions,
       died
FROM months m
