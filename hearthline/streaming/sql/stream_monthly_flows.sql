-- The pool's starts and exits per month and household type, once all rows have arrived.
WITH enrollments AS (
    SELECT cleaned.*, pool_type AS household_type,
        CASE WHEN chronic_program AND veteran_status IS DISTINCT FROM 'Yes' THEN 'Yes' END AS chronic_status,
        pool_outcome AS exit_outcome
    FROM (
        SELECT DISTINCT case_number, veteran_status, program_name, start_date, end_date, dismissal_reason
        FROM pool_extract
    ) AS cleaned
    JOIN program_types USING (program_name)
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND pool_type IS NOT NULL
), events AS (
    SELECT start_date AS day, household_type, false AS is_exit, NULL AS outcome FROM enrollments
    UNION ALL
    SELECT end_date, household_type, true, exit_outcome FROM enrollments
)
SELECT CAST(date_trunc('month', day) AS DATE) AS report_month, household_type,
    count(*) FILTER (NOT is_exit) AS starts,
    count(*) FILTER (is_exit) AS exits,
    count(*) FILTER (outcome = 'Housed') AS housing_placements,
    count(*) FILTER (outcome = 'Inactive') AS moved_to_inactive,
    count(*) FILTER (outcome = 'No longer meets population criteria') AS ineligible
FROM events
WHERE day IS NOT NULL
GROUP BY report_month, household_type
