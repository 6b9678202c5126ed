SELECT study_id, count(last_step) AS diagnosed,
       count(*) FILTER (WHERE last_step >= 2) AS exposed,
       count(*) FILTER (WHERE last_step = 3) AS aged
FROM studies LEFT JOIN batch_progress USING (study_id)
GROUP BY study_id
