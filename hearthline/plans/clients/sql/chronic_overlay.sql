-- The distinct assessed enrollments, flagged where any review found the client chronic.
SELECT DISTINCT case_number, veteran_status, program_name, start_date, end_date, dismissal_reason,
    CASE WHEN case_number IN (SELECT case_number FROM chronic_extract WHERE chronic_code = 'CH')
        THEN 'Yes' END AS chronic_status
FROM assessment_extract
