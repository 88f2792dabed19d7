-- Everyone active in the pool or a shelter on 30 June 2023.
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
    CASE WHEN count(DISTINCT source) = 2 THEN 'both' ELSE min(source) END AS found_in,
    min(start_date) AS active_since,
    count(DISTINCT program_name) AS active_programs,
    count(*) FILTER (veteran_status = 'Yes') > 0 AS veteran,
    EXISTS (FROM chronic_extract AS review WHERE review.case_number = started.case_number AND chronic_code = 'CH')
        AS chronic
FROM started
WHERE active
GROUP BY case_number
