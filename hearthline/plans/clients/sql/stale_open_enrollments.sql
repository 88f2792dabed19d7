-- The clients active only in the pool on 30 June 2023 and unseen for over 90 days.
WITH entries AS (
    SELECT 'pool' AS source, case_number, veteran_status, program_name, start_date, end_date FROM pool_extract
    UNION ALL
    SELECT 'shelter', case_number, veteran_status, program_name, start_date, end_date FROM shelter_extract
), started AS (
    SELECT *, end_date IS NULL OR end_date < start_date OR end_date > DATE '2023-06-30' AS active
    FROM entries
    WHERE case_number IS NOT NULL AND start_date <= DATE '2023-06-30'
)
SELECT case_number,
    min(start_date) FILTER (source = 'pool' AND active) AS active_since,
    greatest(max(start_date), max(end_date) FILTER (source = 'shelter' AND NOT active)) AS last_contact,
    CAST(DATE '2023-06-30' - last_contact AS INT) AS days_silent
FROM started
GROUP BY case_number
HAVING active_since IS NOT NULL AND count(*) FILTER (source = 'shelter' AND active) = 0 AND days_silent > 90
