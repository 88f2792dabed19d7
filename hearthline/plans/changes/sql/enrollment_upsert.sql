-- The newest change of every enrollment that was not deleted.
WITH existing AS (
    SELECT *
    FROM enrollment_changes
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind <> 'delete'
)
SELECT enrollment_id, change_id, changed_at,
    case_number, veteran_status, program_name, start_date, end_date, dismissal_reason
FROM existing
