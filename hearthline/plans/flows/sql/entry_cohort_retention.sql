-- Each month's new pool clients, followed to December 2023.
WITH months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), entries AS (
    SELECT *, min(start_date) OVER (PARTITION BY case_number) AS first_date
    FROM pool_extract
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND start_date IS NOT NULL
)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
    CAST(date_diff('month', first_date, report_month) AS INT) AS months_since,
    count(DISTINCT case_number) AS cohort_clients,
    count(DISTINCT case_number) FILTER (
        start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end)
    ) AS active_clients,
    count(DISTINCT case_number) FILTER (
        end_date BETWEEN start_date AND month_end AND pool_outcome = 'Housed'
    ) AS ever_housed
FROM entries JOIN months ON first_date <= month_end
WHERE first_date >= DATE '2022-01-01'
GROUP BY cohort_month, months_since
