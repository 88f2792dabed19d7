-- The pool's stock per subpopulation against its mean inflow and placements over six months.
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
    SELECT *, report_month - INTERVAL 5 MONTH AS since,
        unnest(['all', 'singles', 'youth', 'families', 'veterans', 'chronic', 'chronic_veterans']) AS segment
    FROM months
), members AS (
    SELECT *, unnest([
        'all',
        CASE household_type WHEN 'Single Adults' THEN 'singles' WHEN 'Youth' THEN 'youth'
            WHEN 'Families' THEN 'families' END,
        CASE WHEN veteran_status = 'Yes' THEN 'veterans' END,
        CASE WHEN chronic_status = 'Yes' THEN 'chronic' END,
        CASE WHEN chronic_status = 'Yes' AND veteran_status = 'Yes' THEN 'chronic_veterans' END
    ]) AS segment
    FROM enrollments
)
SELECT report_month, segment,
    count(*) FILTER (
        start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end)
    ) AS actively_homeless,
    count(*) FILTER (
        start_date BETWEEN since AND month_end
            AND (end_date IS NULL OR end_date < start_date OR end_date > last_day(start_date))
    ) / 6 AS mean_inflow,
    count(*) FILTER (end_date BETWEEN since AND month_end AND exit_outcome = 'Housed') / 6 AS mean_placements,
    actively_homeless / nullif(mean_placements, 0) AS months_to_clear
FROM grid LEFT JOIN members USING (segment)
GROUP BY report_month, segment
