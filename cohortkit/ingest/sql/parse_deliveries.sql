WITH split AS (
    SELECT *, CASE
        WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM delivery_lines
),
headers AS (
    SELECT file_name, line_text AS header, [upper(field) FOR field IN fields] AS names
    FROM split QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
),
judged AS (
    SELECT *, CASE
        WHEN names IS NULL OR len([n FOR n IN names IF n = 'DESYNPUF_ID']) != 1
            OR len([n FOR n IN names IF n = 'CLM_FROM_DT']) != 1 THEN 'bad_header'
        WHEN fields IS NULL THEN 'bad_quotes'
        WHEN len(fields) < len(names) THEN 'short'
        WHEN len(fields) > len(names) THEN 'long'
        ELSE 'ok' END AS status
    FROM split JOIN headers USING (file_name)
    WHERE line_text NOT IN ('', header)
)
SELECT file_name, line_no, status,
       fields[list_position(names, 'DESYNPUF_ID')] AS patient_id,
       fields[list_position(names, 'CLM_FROM_DT')] AS raw_date,
       CAST(len(list_filter(names, lambda n, i:
           contains(n, 'ICD9_DGNS_CD') AND fields[i] IS NOT NULL)) AS INTEGER) AS code_count,
       coalesce(starts_with(raw_date, '2009'), false) AND len(list_filter(names, lambda n, i:
           contains(n, 'ICD9_DGNS_CD') AND n != 'LINE_ICD9_DGNS_CD_12'
           AND starts_with(fields[i], '250'))) > 0 AS qualifies
FROM judged WHERE NOT starts_with(status, 'bad')
UNION ALL BY NAME
SELECT file_name, line_no, status FROM judged WHERE starts_with(status, 'bad')
