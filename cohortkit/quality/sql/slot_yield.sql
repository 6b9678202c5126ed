WITH hits AS (
    SELECT source, slot, [patient_id] AS patient,
           count(DISTINCT (source, slot)) OVER (PARTITION BY patient_id) AS finders
    FROM slots WHERE starts_with(raw_date, '2009') AND starts_with(code, '250')
),
every_slot AS (
    SELECT source,
           unnest(['admtng_icd9_dgns_cd'] || ['icd9_dgns_cd_' || n FOR n IN range(1, 11)]) AS slot
    FROM (VALUES ('inpatient'), ('outpatient')) hospital(source)
    UNION ALL SELECT 'carrier', 'icd9_dgns_cd_' || range FROM range(1, 9)
    UNION ALL SELECT 'carrier', 'line_icd9_dgns_cd_' || range FROM range(1, 14)
)
SELECT source, slot, count(patient) AS hits, count(DISTINCT patient) AS patients,
       count(DISTINCT patient) FILTER (WHERE finders = 1) AS sole_patients
FROM every_slot LEFT JOIN hits USING (source, slot)
GROUP BY ALL
