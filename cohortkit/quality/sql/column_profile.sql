WITH tables AS (
    SELECT 'inpatient' AS source, coalesce(list(COLUMNS(* EXCLUDE load_date)), []) FROM inpatient
    UNION ALL BY NAME
    SELECT 'outpatient' AS source, coalesce(list(COLUMNS(* EXCLUDE load_date)), []) FROM outpatient
    UNION ALL BY NAME
    SELECT 'carrier' AS source, coalesce(list(COLUMNS(* EXCLUDE load_date)), []) FROM carrier
    UNION ALL BY NAME
    SELECT 'prescription' AS source, coalesce(list(COLUMNS(* EXCLUDE load_date)), [])
    FROM prescription
    UNION ALL BY NAME
    SELECT 'beneficiary' AS source, coalesce(list(COLUMNS(* EXCLUDE row_seq)), []) FROM beneficiary
)
SELECT source, column_name, len(cells) AS row_count,
       len([cell FOR cell IN cells IF cell IS NULL]) AS null_count,
       len(list_distinct(cells)) AS distinct_count,
       CAST(list_min([length(cell) FOR cell IN cells]) AS INTEGER) AS min_length,
       CAST(list_max([length(cell) FOR cell IN cells]) AS INTEGER) AS max_length
FROM tables UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE source)))
