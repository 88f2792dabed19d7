-- The clients on the pool's roster of June 2023 whose history includes later events.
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
)
SELECT case_number,
    count(*) AS enrollments,
    count(*) FILTER (coalesce(start_date, end_date, DATE '2023-06-30') <= DATE '2023-06-30') AS enrollments_then,
    max(end_date) FILTER (exit_outcome = 'Housed') AS last_move_in_date,
    max(end_date) FILTER (exit_outcome = 'Housed' AND end_date <= DATE '2023-06-30') AS last_move_in_date_then,
    max(end_date) FILTER (exit_outcome = 'Inactive') AS last_inactive_date,
    max(end_date) FILTER (exit_outcome = 'Inactive' AND end_date <= DATE '2023-06-30') AS last_inactive_date_then
FROM enrollments
GROUP BY case_number
HAVING bool_or(
        start_date <= DATE '2023-06-30' AND (end_date IS NULL OR end_date < start_date OR end_date > DATE '2023-06-30')
        OR end_date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30'
    )
    AND (count(*) > enrollments_then OR greatest(last_move_in_date, last_inactive_date) > DATE '2023-06-30')
