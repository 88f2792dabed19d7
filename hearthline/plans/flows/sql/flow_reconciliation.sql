-- The pool's opening stock, starts, exits and closing stock per month.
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
), months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), monthly AS (
    SELECT *,
        start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end) AS active,
        start_date BETWEEN report_month AND month_end AS started,
        end_date BETWEEN report_month AND month_end AS exited
    FROM months
    LEFT JOIN enrollments ON least(start_date, end_date) <= month_end
), judged AS (
    SELECT *, exited AND end_date >= start_date AS closed FROM monthly
)
SELECT report_month,
    count(*) FILTER (
        start_date < report_month AND (end_date IS NULL OR end_date < start_date OR end_date >= report_month)
    ) AS opening_active,
    count(*) FILTER (started) AS starts,
    count(*) FILTER (closed AND exit_outcome = 'Housed') AS exits_housed,
    count(*) FILTER (closed AND exit_outcome = 'Inactive') AS exits_inactive,
    count(*) FILTER (closed AND exit_outcome = 'No longer meets population criteria') AS exits_ineligible,
    count(*) FILTER (closed) - exits_housed - exits_inactive - exits_ineligible AS exits_other,
    count(*) FILTER (exited AND (start_date IS NULL OR start_date > end_date)) AS exits_unbalanced,
    count(*) FILTER (active) AS closing_active
FROM judged
GROUP BY report_month
