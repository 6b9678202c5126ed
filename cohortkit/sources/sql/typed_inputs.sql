-- The input tables with plain names and typed values, as common table expressions.
raw_claims AS (
    SELECT 'inpatient' AS source, 1 AS source_no, * FROM inpatient
    UNION ALL BY NAME
    SELECT 'outpatient' AS source, 2 AS source_no, * FROM outpatient
    UNION ALL BY NAME
    SELECT 'carrier' AS source, 3 AS source_no, * FROM carrier
),
readable_dates AS (
    SELECT raw, CAST(try_strptime(left(raw, 8), '%Y%m%d') AS DATE) AS value
    FROM (
        SELECT unnest([clm_from_dt, clm_thru_dt]) AS raw FROM raw_claims
        UNION SELECT srvc_dt FROM prescription
        UNION SELECT unnest([bene_birth_dt, bene_death_dt]) FROM beneficiary
    )
    WHERE regexp_matches(raw, '^[0-9]{8}') AND NOT starts_with(raw, '0000')
),
readable_amounts AS (
    SELECT raw, TRY_CAST(raw AS DECIMAL(18, 2)) AS value
    FROM (SELECT clm_pmt_amt AS raw FROM raw_claims UNION SELECT tot_rx_cst_amt FROM prescription)
    WHERE regexp_full_match(raw, '-?[0-9]{1,9}([.][0-9]{1,2})?')
),
claims AS (
    SELECT c.*, desynpuf_id AS patient_id, clm_id AS claim_id, prvdr_num AS provider,
           clm_from_dt AS raw_date, f.value AS event_date, t.value AS thru_date, a.value AS paid
    FROM raw_claims c
    LEFT JOIN readable_dates f ON f.raw = clm_from_dt
    LEFT JOIN readable_dates t ON t.raw = clm_thru_dt
    LEFT JOIN readable_amounts a ON a.raw = clm_pmt_amt
),
slots AS (
    SELECT * FROM claims UNPIVOT (code FOR slot IN (COLUMNS('icd9_dgns_cd')))
),
fills AS (
    SELECT desynpuf_id AS patient_id, pde_id AS fill_id, srvc_dt AS raw_date,
           d.value AS event_date, prod_srvc_id AS code, a.value AS paid, load_date,
           CASE WHEN regexp_full_match(days_suply_num, '[0-9]{1,3}')
                THEN nullif(TRY_CAST(days_suply_num AS INTEGER), 0) END AS supply_days
    FROM prescription
    LEFT JOIN readable_dates d ON d.raw = srvc_dt
    LEFT JOIN readable_amounts a ON a.raw = tot_rx_cst_amt
),
records AS (
    SELECT source, patient_id, claim_id AS record_id, event_date, paid, load_date FROM claims
    UNION ALL
    SELECT 'prescription', patient_id, fill_id, event_date, paid, load_date FROM fills
),
people AS (
    SELECT row_seq, desynpuf_id AS patient_id, b.value AS birth_date, d.value AS death_date,
           bene_sex_ident_cd AS sex, bene_race_cd AS race, bene_esrd_ind AS esrd
    FROM beneficiary
    LEFT JOIN readable_dates b ON b.raw = bene_birth_dt
    LEFT JOIN readable_dates d ON d.raw = bene_death_dt
),
latest_people AS (
    SELECT * FROM people QUALIFY row_seq = max(row_seq) OVER (PARTITION BY patient_id)
),
listed_fills AS (
    SELECT * FROM fills JOIN (SELECT DISTINCT list_name, code FROM drug_lists) USING (code)
),
listed_diagnoses AS (
    SELECT slots.*, list_name FROM slots JOIN diagnosis_lists ON starts_with(code, code_prefix)
)
