-- Per program, how long after its start an enrollment was first received.
WITH first_entries AS (
    SELECT *, CAST(received_at AS DATE) - start_date AS lag_days
    FROM enrollment_changes
    WHERE change_kind <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY changed_at, change_id) = 1
)
SELECT program_name, count(*) AS enrollments, avg(lag_days) AS avg_lag_days, CAST(max(lag_days) AS INT) AS max_lag_days,
    count(*) FILTER (date_trunc('month', received_at) > date_trunc('month', start_date)) AS missed_month
FROM first_entries
WHERE start_date IS NOT NULL
GROUP BY program_name
