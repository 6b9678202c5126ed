SELECT step, label, (SELECT count(*) FROM progress WHERE last_step >= step) AS patients
FROM (VALUES
    (1, 'Diabetes diagnosis in 2009'),
    (2, 'Lovastatin fill within 12 months'),
    (3, 'Age >= 65 at index')
) steps(step, label)
