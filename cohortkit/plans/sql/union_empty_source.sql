WITH subsets AS (
    SELECT range & 1 > 0 AS has_inpatient, range & 2 > 0 AS has_outpatient,
           range & 4 > 0 AS has_carrier
    FROM range(8)
),
indexed AS (
    SELECT subsets.*, patient_id, min(event_date) AS index_date, true AS found
    FROM subsets JOIN qualifying_claims ON [has_inpatient, has_outpatient, has_carrier][source_no]
    GROUP BY ALL
)
SELECT has_inpatient, has_outpatient, has_carrier, count(found) AS diagnosed,
       count(*) FILTER (WHERE last_step >= 2) AS exposed,
       count(*) FILTER (WHERE last_step = 3) AS aged
FROM subsets
LEFT JOIN indexed USING (has_inpatient, has_outpatient, has_carrier)
LEFT JOIN steps_from_day USING (patient_id, index_date)
GROUP BY ALL
