-- The inserts that start 1 to 180 days after a move-in on another enrollment of the client.
SELECT DISTINCT change_id, enrollment_id, case_number, program_name, start_date
FROM enrollment_changes AS entry
WHERE change_kind = 'insert' AND EXISTS (
    FROM enrollment_changes AS move_in
    JOIN exit_reasons USING (dismissal_reason)
    WHERE move_in.change_kind <> 'delete' AND shelter_outcome = 'Housed'
        AND move_in.case_number = entry.case_number AND move_in.enrollment_id <> entry.enrollment_id
        AND entry.start_date - move_in.end_date BETWEEN 1 AND 180
)
