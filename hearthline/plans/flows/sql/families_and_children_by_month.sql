-- The children and families active in the pool at each month end.
WITH enrollments AS (
    SELECT *, relationship = 'Child' AS child, pool_type = 'Families' AS in_family
    FROM (SELECT DISTINCT * EXCLUDE (client_name) FROM pool_extract)
    JOIN program_types USING (program_name)
    WHERE case_number IS NOT NULL AND pool_type IS NOT NULL
), months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
)
SELECT report_month,
    count(*) FILTER (child) AS active_children,
    count(DISTINCT case_number) FILTER (child) AS distinct_children,
    count(DISTINCT family_name) FILTER (in_family) AS active_families,
    count(DISTINCT family_name) FILTER (in_family AND child) AS families_with_children
FROM months
LEFT JOIN enrollments ON start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end)
GROUP BY report_month
