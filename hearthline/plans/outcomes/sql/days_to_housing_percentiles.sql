-- The spread of the pool's days to housing per month and household type.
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
), placed AS (
    SELECT CAST(date_trunc('month', end_date) AS DATE) AS report_month, household_type, count(*) AS placements,
        avg(end_date - start_date) AS avg_days, list_sort(list(CAST(end_date - start_date AS INT))) AS days
    FROM enrollments
    WHERE exit_outcome = 'Housed' AND start_date IS NOT NULL AND year(end_date) IN (2022, 2023)
    GROUP BY report_month, household_type
)
SELECT report_month, household_type, placements, avg_days,
    days[(25 * placements + 99) // 100] AS p25_days,
    days[(50 * placements + 99) // 100] AS p50_days,
    days[(75 * placements + 99) // 100] AS p75_days,
    days[(90 * placements + 99) // 100] AS p90_days
FROM placed
