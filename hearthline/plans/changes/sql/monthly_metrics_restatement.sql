-- Each month's figures from the changes known at its close, and from all changes.
WITH months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), snapshots AS (
    SELECT *, 'reported' AS basis FROM months JOIN enrollment_changes ON received_at < month_end + 1
    UNION ALL
    SELECT *, 'final' FROM months JOIN enrollment_changes ON received_at IS NOT NULL
), states AS (
    SELECT report_month, basis,
        start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end) AS active,
        end_date BETWEEN report_month AND month_end AND shelter_outcome = 'Housed' AS placed
    FROM snapshots
    LEFT JOIN exit_reasons USING (dismissal_reason)
    QUALIFY change_kind <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY report_month, basis, enrollment_id ORDER BY changed_at DESC, change_id DESC
    )
)
SELECT report_month,
    count(*) FILTER (basis = 'reported' AND active) AS reported_active,
    count(*) FILTER (basis = 'final' AND active) AS final_active,
    count(*) FILTER (basis = 'reported' AND placed) AS reported_placements,
    count(*) FILTER (basis = 'final' AND placed) AS final_placements
FROM months LEFT JOIN states USING (report_month)
GROUP BY report_month
