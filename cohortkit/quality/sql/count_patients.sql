WITH everything AS (
    SELECT source, patient_id FROM records UNION ALL SELECT 'beneficiary', patient_id FROM people
),
grouped AS (
    SELECT source, [patient_id] AS patient FROM everything
    UNION ALL SELECT 'claims', [patient_id] FROM claims
    UNION ALL SELECT 'all', [patient_id] FROM everything
)
SELECT source, count(patient) AS row_count, count(DISTINCT patient) AS patients
FROM unnest(
    ['inpatient', 'outpatient', 'carrier', 'prescription', 'beneficiary', 'claims', 'all']
) sources(source)
LEFT JOIN grouped USING (source)
GROUP BY source
