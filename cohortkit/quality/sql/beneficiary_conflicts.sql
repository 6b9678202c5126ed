SELECT desynpuf_id AS patient_id, column_name, count(DISTINCT [value]) AS value_count,
       first(value ORDER BY row_seq) AS earliest_value,
       last(value ORDER BY row_seq) AS latest_value
FROM beneficiary UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^bene_')))
WHERE desynpuf_id IS NOT NULL
GROUP BY ALL HAVING value_count > 1
