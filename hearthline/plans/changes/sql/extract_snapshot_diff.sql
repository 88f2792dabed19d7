-- The enrollments that differ between the extracts of 1 July and 1 August 2023.
WITH july AS (
    SELECT *
    FROM enrollment_changes
    WHERE received_at < TIMESTAMP '2023-07-01'
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind <> 'delete'
), august AS (
    SELECT *
    FROM enrollment_changes
    WHERE received_at < TIMESTAMP '2023-08-01'
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_kind <> 'delete'
), compared AS (
    SELECT enrollment_id,
        CASE WHEN july.change_id IS NULL THEN 'added' WHEN august.change_id IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
        concat_ws(
            ',',
            CASE WHEN july.case_number IS DISTINCT FROM august.case_number THEN 'case_number' END,
            CASE WHEN july.dismissal_reason IS DISTINCT FROM august.dismissal_reason THEN 'dismissal_reason' END,
            CASE WHEN july.end_date IS DISTINCT FROM august.end_date THEN 'end_date' END,
            CASE WHEN july.program_name IS DISTINCT FROM august.program_name THEN 'program_name' END,
            CASE WHEN july.start_date IS DISTINCT FROM august.start_date THEN 'start_date' END,
            CASE WHEN july.veteran_status IS DISTINCT FROM august.veteran_status THEN 'veteran_status' END
        ) AS differing,
        CASE WHEN august.change_id IS NULL THEN july.case_number ELSE august.case_number END AS case_number
    FROM july FULL JOIN august USING (enrollment_id)
)
SELECT enrollment_id, difference, CASE WHEN difference = 'changed' THEN differing END AS changed_fields, case_number
FROM compared
WHERE difference <> 'changed' OR differing <> ''
