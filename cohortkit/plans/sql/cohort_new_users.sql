WITH first_fills AS (
    SELECT patient_id, event_date AS start_date, list_name
    FROM listed_fills WHERE list_name IN ('lovastatin', 'other_statin')
    QUALIFY event_date = min(event_date) OVER (PARTITION BY patient_id)
)
SELECT patient_id, index_date, start_date, min(list_name) AS arm
FROM cohort JOIN first_fills USING (patient_id)
WHERE start_date > index_date AND start_date < window_end
GROUP BY ALL HAVING count(DISTINCT list_name) = 1
