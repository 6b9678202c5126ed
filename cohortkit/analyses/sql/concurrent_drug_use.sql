WITH covered AS (
    SELECT DISTINCT patient_id, code, event_date + CAST(unnest(range(supply_days)) AS INTEGER) AS day,
           code IN (SELECT code FROM drug_lists WHERE list_name = 'lovastatin') AS is_listed
    FROM fills
    WHERE patient_id IN (SELECT patient_id FROM study_fills)
      AND code IS NOT NULL AND event_date IS NOT NULL
),
shared AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY patient_id, code ORDER BY day) AS INTEGER) AS run
    FROM (FROM covered WHERE NOT is_listed) others
    SEMI JOIN (FROM covered WHERE is_listed) listed USING (patient_id, day)
)
SELECT code, count(DISTINCT patient_id) AS patients, count(*) AS episodes,
       CAST(sum(days) AS BIGINT) AS shared_days, CAST(max(days) AS INTEGER) AS longest_days,
       count(DISTINCT patient_id)
           / (SELECT count(DISTINCT patient_id) FROM covered WHERE is_listed) AS user_share
FROM (SELECT patient_id, code, count(*) AS days FROM shared GROUP BY patient_id, code, run)
GROUP BY code
