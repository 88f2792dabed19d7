-- The households that are on, join and leave the shelters' active list each month.
WITH months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), entries AS (
    SELECT *, min(start_date) OVER (PARTITION BY family_id) AS first_date
    FROM shelter_extract
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE family_id IS NOT NULL AND start_date IS NOT NULL
), households AS (
    SELECT report_month, family_id,
        bool_or(
            start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end)
        ) AS is_active,
        bool_or(
            start_date < report_month AND (end_date IS NULL OR end_date < start_date OR end_date >= report_month)
        ) AS was_active,
        min(first_date) >= report_month AS is_new,
        count(*) FILTER (end_date BETWEEN report_month AND month_end AND shelter_outcome = 'Housed') > 0 AS housed
    FROM months JOIN entries ON first_date <= month_end
    GROUP BY report_month, family_id
)
SELECT report_month,
    count(*) FILTER (is_active) AS active_households,
    count(*) FILTER (is_active AND NOT was_active AND is_new) AS new_households,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_households,
    count(*) FILTER (was_active AND NOT is_active AND housed) AS left_housed,
    count(*) FILTER (was_active AND NOT is_active AND NOT housed) AS left_other
FROM months LEFT JOIN households USING (report_month)
GROUP BY report_month
