WITH grid AS (
    SELECT * FROM unnest([3, 6, 12, 24]) w(window_months), unnest([false, true]) c(closed_ends),
                  unnest([60, 65, 70]) a(min_age), unnest(['calendar', 'days365']) m(age_method),
                  unnest(['any', 'last']) b(birth_rule)
),
treated AS (
    SELECT DISTINCT grid.*, patient_id
    FROM cohort JOIN study_fills USING (patient_id)
    JOIN grid ON CASE WHEN closed_ends
        THEN event_date BETWEEN index_date AND index_date + to_months(window_months)
        ELSE event_date > index_date AND event_date < index_date + to_months(window_months) END
),
placed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM cohort_ages a
        WHERE a.patient_id = t.patient_id AND (birth_rule = 'any' OR is_latest)
          AND if(age_method = 'calendar', age, (index_date - birth_date) / 365) >= min_age
    ) AS old_enough
    FROM treated t
)
SELECT grid.*, count(patient_id) AS exposed, count(*) FILTER (WHERE old_enough) AS aged
FROM grid LEFT JOIN placed USING (window_months, closed_ends, min_age, age_method, birth_rule)
GROUP BY ALL
