-- The pool's roster of every month of 2022 and 2023.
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
), dated AS (
    SELECT *,
        CASE WHEN exit_outcome = 'Housed' THEN end_date END AS move_in_date,
        CASE WHEN exit_outcome = 'Inactive' THEN end_date END AS inactive_date
    FROM enrollments
), enriched AS (
    SELECT *,
        count(*) OVER client AS client_enrollments,
        count(*) OVER client_type AS client_type_enrollments,
        min(start_date) OVER client AS first_identified_date,
        CASE WHEN count(*) OVER client_type > 1 AND start_date > min(start_date) OVER client
            THEN start_date END AS return_date,
        max(move_in_date) OVER client AS last_move_in_date,
        max(inactive_date) OVER client AS last_inactive_date
    FROM dated
    WINDOW client AS (PARTITION BY case_number), client_type AS (PARTITION BY case_number, household_type)
), months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
)
SELECT report_month, 'active' AS cohort, enriched.*
FROM months JOIN enriched
    ON start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end)
UNION ALL
SELECT report_month, 'exited', enriched.*
FROM months JOIN enriched ON end_date BETWEEN report_month AND month_end
