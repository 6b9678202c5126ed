WITH ids AS (
    SELECT raw_id, count(*) AS row_count, bool_or(enrolled) AS enrolled,
           upper(regexp_replace(raw_id, '[^A-Za-z0-9]', '', 'g')) AS cleaned,
           regexp_full_match(cleaned, '[0-9A-F]{16}') AS is_known
    FROM (SELECT patient_id AS raw_id, false AS enrolled FROM records
          UNION ALL SELECT patient_id, true FROM people)
    WHERE raw_id IS NOT NULL GROUP BY raw_id
),
neighbours AS (
    SELECT raw_id, count(*) AS guesses, min(known_id) AS guess
    FROM (FROM ids WHERE NOT is_known)
    JOIN (SELECT DISTINCT cleaned AS known_id FROM ids WHERE is_known)
      ON levenshtein(cleaned, known_id) = 1
    GROUP BY raw_id
),
resolved AS (
    SELECT raw_id, CASE WHEN is_known THEN cleaned WHEN guesses = 1 THEN guess END AS patient_id,
           CASE WHEN is_known AND raw_id = cleaned THEN 'valid' WHEN is_known THEN 'cleaned'
                WHEN guesses = 1 THEN 'near' WHEN guesses > 1 THEN 'ambiguous'
                ELSE 'unresolved' END AS status,
           row_count, enrolled
    FROM ids LEFT JOIN neighbours USING (raw_id)
)
SELECT * EXCLUDE (enrolled),
       patient_id IS NOT NULL AND bool_or(enrolled) OVER (PARTITION BY patient_id) AS has_beneficiary
FROM resolved
