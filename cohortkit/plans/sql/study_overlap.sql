WITH finals AS (
    SELECT study_id, coalesce(list(patient_id) FILTER (WHERE last_step = 3), []) AS members
    FROM studies LEFT JOIN batch_progress USING (study_id)
    GROUP BY study_id
)
SELECT a.study_id AS study_a, b.study_id AS study_b,
       len(list_intersect(a.members, b.members)) AS in_both,
       len(a.members) - in_both AS only_a, len(b.members) - in_both AS only_b
FROM finals a JOIN finals b ON a.study_id < b.study_id
