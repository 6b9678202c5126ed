SELECT sex, race, esrd, count(*) AS diagnosed,
       count(*) FILTER (WHERE last_step >= 2) AS exposed,
       count(*) FILTER (WHERE last_step = 3) AS aged
FROM (
    SELECT coalesce(sex, 'unknown') AS sex, coalesce(race, 'unknown') AS race,
           coalesce(esrd, 'unknown') AS esrd, last_step
    FROM progress LEFT JOIN latest_people USING (patient_id)
)
GROUP BY CUBE (sex, race, esrd)
