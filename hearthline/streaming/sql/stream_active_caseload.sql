-- Each program's open enrollments after all changes.
WITH existing AS (
    SELECT *
    FROM enrollment_changes
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind <> 'delete'
)
SELECT program_name, count(*) AS open_enrollments, count(*) FILTER (veteran_status = 'Yes') AS open_veterans
FROM existing
WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date < start_date)
GROUP BY program_name
