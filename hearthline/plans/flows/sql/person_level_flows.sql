-- The people who are on, join and leave the pool's active list each month.
WITH months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), entries AS (
    SELECT *, min(start_date) OVER (PARTITION BY case_number) AS first_date
    FROM pool_extract
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND start_date IS NOT NULL
), clients AS (
    SELECT report_month, case_number,
        bool_or(
            start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end)
        ) AS is_active,
        bool_or(
            start_date < report_month AND (end_date IS NULL OR end_date < start_date OR end_date >= report_month)
        ) AS was_active,
        min(first_date) >= report_month AS is_new,
        count(*) FILTER (end_date BETWEEN report_month AND month_end AND pool_outcome = 'Housed') > 0 AS housed
    FROM months JOIN entries ON first_date <= month_end
    GROUP BY report_month, case_number
)
SELECT report_month,
    count(*) FILTER (is_active) AS active_clients,
    count(*) FILTER (is_active AND NOT was_active AND is_new) AS new_clients,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_clients,
    count(*) FILTER (was_active AND NOT is_active AND housed) AS left_housed,
    count(*) FILTER (was_active AND NOT is_active AND NOT housed) AS left_other
FROM months LEFT JOIN clients USING (report_month)
GROUP BY report_month
