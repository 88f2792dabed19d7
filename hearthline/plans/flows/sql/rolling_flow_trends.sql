-- The pool's monthly starts and placements per household type, with moving figures.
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
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT pool_type) FROM program_types WHERE pool_type IS NOT NULL)) AS household_type
    FROM months
), series AS (
    SELECT report_month, household_type,
        count(*) FILTER (start_date BETWEEN report_month AND month_end) AS starts,
        count(*) FILTER (end_date BETWEEN report_month AND month_end AND exit_outcome = 'Housed') AS placements
    FROM grid
    LEFT JOIN enrollments USING (household_type)
    GROUP BY report_month, household_type
)
SELECT *,
    CASE WHEN report_month >= DATE '2022-03-01' THEN avg(starts) OVER last_three END AS starts_mean_3m,
    CASE WHEN report_month >= DATE '2022-03-01' THEN avg(placements) OVER last_three END AS placements_mean_3m,
    starts - lag(starts, 12) OVER (PARTITION BY household_type ORDER BY report_month) AS starts_year_change,
    CAST(sum(placements) OVER this_year AS BIGINT) AS placements_year_to_date
FROM series
WINDOW last_three AS (PARTITION BY household_type ORDER BY report_month ROWS 2 PRECEDING),
    this_year AS (PARTITION BY household_type, year(report_month) ORDER BY report_month)
