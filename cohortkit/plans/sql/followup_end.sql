SELECT e.*,
       count(*) FILTER (WHERE event_date < end_clamped) AS fills_clamped,
       count(*) FILTER (WHERE event_date < end_rollover) AS fills_rollover
FROM yearly_entries e
LEFT JOIN study_fills f ON f.patient_id = e.patient_id AND event_date > index_date
GROUP BY ALL
