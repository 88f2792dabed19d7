-- The history of the least case number that is in both extracts.
WITH entries AS (
    SELECT case_number, 'pool' AS extract_name, program_name, start_date, end_date, dismissal_reason,
        pool_outcome AS exit_outcome
    FROM pool_extract LEFT JOIN exit_reasons USING (dismissal_reason)
    UNION
    SELECT case_number, 'shelter' AS extract_name, program_name, start_date, end_date, dismissal_reason,
        shelter_outcome AS exit_outcome
    FROM shelter_extract LEFT JOIN exit_reasons USING (dismissal_reason)
)
SELECT case_number,
    row_number() OVER (ORDER BY start_date, end_date, extract_name, program_name, dismissal_reason) AS entry_number,
    * EXCLUDE (case_number)
FROM entries
WHERE case_number = (SELECT min(case_number) FROM pool_extract SEMI JOIN shelter_extract USING (case_number))
