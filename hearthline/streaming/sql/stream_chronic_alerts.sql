-- The open assessed enrollments of clients whom a review found chronic.
SELECT DISTINCT case_number, program_name, start_date
FROM assessment_extract
WHERE program_name IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date < start_date)
    AND case_number IN (SELECT case_number FROM chronic_extract WHERE chronic_code = 'CH')
