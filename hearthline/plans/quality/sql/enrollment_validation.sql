-- The distinct shelter rows that have a problem.
WITH checked AS (
    SELECT *,
        case_number IS NULL AS no_client,
        shelter_type IS NULL
            AND (relationship = 'Self/Head of Household' AND age BETWEEN 18 AND 24) IS NOT TRUE AS no_type
    FROM (SELECT DISTINCT * EXCLUDE (client_name, gender, race_ethnicity, dob) FROM shelter_extract)
    LEFT JOIN program_types USING (program_name)
    LEFT JOIN (SELECT dismissal_reason, true AS listed FROM exit_reasons) USING (dismissal_reason)
)
SELECT case_number, program_name, start_date, end_date, dismissal_reason,
    concat_ws(
        ',',
        CASE WHEN no_client THEN 'missing_client' END,
        CASE WHEN no_type THEN 'no_household_type' END,
        CASE WHEN start_date IS NULL THEN 'missing_start' END,
        CASE WHEN end_date < start_date THEN 'end_before_start' END,
        CASE WHEN end_date IS NOT NULL AND dismissal_reason IS NULL THEN 'exit_without_reason' END,
        CASE WHEN end_date IS NULL AND dismissal_reason IS NOT NULL THEN 'reason_without_exit' END,
        CASE WHEN dismissal_reason IS NOT NULL AND listed IS NULL THEN 'unmapped_reason' END
    ) AS problems,
    no_client OR no_type AS rejected
FROM checked
WHERE problems <> ''
