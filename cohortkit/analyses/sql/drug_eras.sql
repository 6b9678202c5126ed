WITH covered AS (
    SELECT patient_id, list_name, event_date + CAST(n AS INTEGER) AS day, bool_or(n = 0) AS filled
    FROM (SELECT *, unnest(range(supply_days)) AS n FROM listed_fills)
    WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
),
breaks AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id, list_name ORDER BY day) - 1 AS gap
    FROM covered
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > 30)
              OVER (PARTITION BY patient_id, list_name ORDER BY day) AS era_no
    FROM breaks
)
SELECT patient_id, list_name, min(day) AS era_start, max(day) AS era_end,
       CAST(count(*) FILTER (WHERE filled) AS INTEGER) AS fill_days,
       CAST(count(*) AS INTEGER) AS covered_days
FROM numbered GROUP BY patient_id, list_name, era_no
