-- Each shelter client's status once all rows have arrived.
WITH marked AS (
    SELECT *, max(end_date) FILTER (end_date >= start_date) OVER (PARTITION BY case_number) AS last_exit_date
    FROM shelter_extract
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND start_date IS NOT NULL
)
SELECT case_number, min(start_date) AS first_identified_date, max(start_date) AS last_start_date, last_exit_date,
    CASE WHEN bool_or(end_date IS NULL OR end_date < start_date) THEN 'active'
        WHEN bool_or(end_date = last_exit_date AND shelter_outcome = 'Housed') THEN 'housed'
        WHEN bool_or(end_date = last_exit_date AND shelter_outcome = 'Inactive') THEN 'inactive'
        ELSE 'other' END AS status
FROM marked
GROUP BY case_number, last_exit_date
