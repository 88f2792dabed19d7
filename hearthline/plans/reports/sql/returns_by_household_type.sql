-- Pool returns dated from the client's first start, and from the first within the household type.
WITH enrollments AS (
    SELECT cleaned.*, pool_type AS household_type,
        CASE WHEN chronic_program AND veteran_status IS DISTINCT FROM 'Yes' THEN 'Yes' END AS chronic_status,
        pool_outcome AS exit_outcome
    FROM (
        SELECT DISTINCT case_number, veteran_status, program_name, start_date, end_date, dismissal_reason
        FROM pool_extract
    ) AS cleaned
    JOIN program_types USING (program_name)
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND pool_type IS NOT NULL
)
SELECT case_number, veteran_status, program_name, start_date, end_date, dismissal_reason, household_type,
    min(start_date) OVER (PARTITION BY case_number) AS first_identified_date,
    min(start_date) OVER (PARTITION BY case_number, household_type) AS type_first_date,
    CASE WHEN start_date > first_identified_date THEN start_date END AS return_date,
    CASE WHEN start_date > type_first_date THEN start_date END AS type_return_date
FROM enrollments
QUALIFY count(*) OVER (PARTITION BY case_number, household_type) > 1
