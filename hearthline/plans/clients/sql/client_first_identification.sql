-- Each shelter client's first start and its program.
WITH marked AS (
    SELECT *, min(start_date) OVER (PARTITION BY case_number) AS first_identified_date
    FROM shelter_extract
    WHERE case_number IS NOT NULL
)
SELECT case_number, first_identified_date,
    min(program_name) FILTER (start_date = first_identified_date) AS first_program
FROM marked
GROUP BY case_number, first_identified_date
