-- Every version of each enrollment with its period of validity.
WITH compared AS (
    SELECT *,
        change_kind <> 'delete' AND NOT (
            coalesce(lag(change_kind) OVER edits, 'delete') <> 'delete'
            AND case_number IS NOT DISTINCT FROM lag(case_number) OVER edits
            AND veteran_status IS NOT DISTINCT FROM lag(veteran_status) OVER edits
            AND program_name IS NOT DISTINCT FROM lag(program_name) OVER edits
            AND start_date IS NOT DISTINCT FROM lag(start_date) OVER edits
            AND end_date IS NOT DISTINCT FROM lag(end_date) OVER edits
            AND dismissal_reason IS NOT DISTINCT FROM lag(dismissal_reason) OVER edits
        ) AS opens
    FROM (SELECT DISTINCT * FROM enrollment_changes)
    WINDOW edits AS (PARTITION BY enrollment_id ORDER BY changed_at, change_id)
), bounded AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY enrollment_id ORDER BY changed_at, change_id) AS valid_to
    FROM compared
    WHERE opens OR change_kind = 'delete'
)
SELECT enrollment_id,
    row_number() OVER (PARTITION BY enrollment_id ORDER BY changed_at, change_id) AS version_number,
    change_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
    case_number, veteran_status, program_name, start_date, end_date, dismissal_reason
FROM bounded
WHERE opens
