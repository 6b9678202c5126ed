WITH held AS (
    SELECT DISTINCT patient_id, left(code, 3) AS item
    FROM cohort JOIN slots USING (patient_id)
    WHERE year(event_date) = 2009 AND item != '250'
),
needed AS (
    SELECT greatest(5, (count(*) + 49) // 50) FROM cohort
),
singles AS (
    SELECT patient_id, item, [item] AS items FROM held
    QUALIFY count(*) OVER (PARTITION BY item) >= (FROM needed)
),
pairs AS (
    SELECT patient_id, a.items || b.items AS items
    FROM singles a JOIN singles b USING (patient_id) WHERE b.item > a.items[-1]
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item) >= (FROM needed)
),
triples AS (
    SELECT patient_id, a.items || b.items AS items
    FROM pairs a JOIN singles b USING (patient_id) WHERE b.item > a.items[-1]
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item) >= (FROM needed)
),
quadruples AS (
    SELECT patient_id, a.items || b.items AS items
    FROM triples a JOIN singles b USING (patient_id) WHERE b.item > a.items[-1]
    QUALIFY count(*) OVER (PARTITION BY a.items, b.item) >= (FROM needed)
)
SELECT array_to_string(items, '+') AS categories, CAST(len(items) AS INTEGER) AS set_size,
       count(*) AS patients, count(*) / (SELECT count(*) FROM cohort) AS support
FROM (
    SELECT items FROM singles UNION ALL SELECT items FROM pairs
    UNION ALL SELECT items FROM triples UNION ALL SELECT items FROM quadruples
)
GROUP BY items
