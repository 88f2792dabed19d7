-- The pool's flow figures for every month of 2022 and 2023.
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
), marked AS (
    SELECT *,
        count(*) OVER (PARTITION BY case_number, household_type) > 1
            AND start_date > min(start_date) OVER (PARTITION BY case_number) AS is_return
    FROM enrollments
), months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), monthly AS (
    SELECT *,
        start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end) AS active,
        start_date BETWEEN report_month AND month_end AS started,
        end_date BETWEEN report_month AND month_end AS exited
    FROM months
    LEFT JOIN marked ON least(start_date, end_date) <= month_end
)
SELECT report_month,
    count(*) FILTER (active) AS actively_homeless,
    count(*) FILTER (active AND started) AS newly_identified,
    count(*) FILTER (active AND started AND is_return) AS returned_to_active,
    count(*) FILTER (exited AND exit_outcome = 'Housed') AS housing_placements,
    count(*) FILTER (exited AND exit_outcome = 'Inactive') AS moved_to_inactive,
    count(*) FILTER (exited AND exit_outcome = 'No longer meets population criteria') AS ineligible_all,
    avg(end_date - start_date) FILTER (exited AND exit_outcome = 'Housed') AS avg_days_to_housing
FROM monthly
GROUP BY report_month
