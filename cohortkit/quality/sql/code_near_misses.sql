WITH listed AS (
    SELECT code FROM drug_lists WHERE list_name = 'lovastatin'
),
misses AS (
    SELECT 'diagnosis' AS kind, code, regexp_replace(code, '[^A-Za-z0-9]', '', 'g') AS cleaned,
           patient_id
    FROM slots WHERE NOT starts_with(code, '250') AND starts_with(cleaned, '250')
    UNION ALL
    SELECT 'drug', code, if(length(bare) < 11, lpad(bare, 11, '0'), bare) AS cleaned, patient_id
    FROM (SELECT *, regexp_replace(code, '[^A-Za-z0-9]', '', 'g') AS bare FROM fills)
    WHERE code NOT IN (SELECT code FROM listed) AND cleaned IN (SELECT code FROM listed)
)
SELECT kind, code AS raw_value, cleaned, count(*) AS occurrences,
       count(DISTINCT patient_id) AS patients
FROM misses GROUP BY ALL
