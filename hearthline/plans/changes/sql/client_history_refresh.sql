-- Each client's history over the enrollments that exist.
WITH existing AS (
    SELECT *
    FROM enrollment_changes
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind <> 'delete'
)
SELECT case_number, count(*) AS enrollments, min(start_date) AS first_identified_date,
    max(end_date) FILTER (shelter_outcome = 'Housed') AS last_move_in_date,
    max(end_date) FILTER (shelter_outcome = 'Inactive') AS last_inactive_date
FROM existing
LEFT JOIN exit_reasons USING (dismissal_reason)
WHERE case_number IS NOT NULL
GROUP BY case_number
