-- The distinct assessed enrollments of the clients whom a review found chronic.
SELECT DISTINCT case_number, veteran_status, program_name, start_date, end_date, dismissal_reason
FROM assessment_extract
WHERE case_number IN (SELECT case_number FROM chronic_extract WHERE chronic_code = 'CH')
