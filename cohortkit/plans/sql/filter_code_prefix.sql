SELECT source, patient_id, claim_id, raw_date, icd9_dgns_cd_1 AS code
FROM claims WHERE starts_with(icd9_dgns_cd_1, '250')
