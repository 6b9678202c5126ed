WITH cases AS (
    SELECT DISTINCT list_name, patient_id, year(event_date) AS service_year,
           min(year(event_date)) OVER (PARTITION BY list_name, patient_id) AS first_year
    FROM listed_diagnoses WHERE year(event_date) BETWEEN 2008 AND 2010
),
cells AS (
    SELECT DISTINCT list_name, service_year,
           (SELECT count(DISTINCT patient_id) FROM claims WHERE year(event_date) = service_year)
               AS population
    FROM diagnosis_lists, unnest([2008, 2009, 2010]) years(service_year)
)
SELECT list_name, cells.service_year, count(patient_id) AS patients,
       count(patient_id) FILTER (WHERE first_year = cells.service_year) AS new_patients,
       population, patients / nullif(population, 0) AS prevalence
FROM cells LEFT JOIN cases USING (list_name, service_year)
GROUP BY list_name, cells.service_year, population
