-- Clients by the verdicts of the three sources of chronic status.
WITH in_pool AS (
    SELECT case_number,
        max(CASE WHEN chronic_program AND veteran_status IS DISTINCT FROM 'Yes' THEN 'yes' ELSE 'no' END) AS verdict
    FROM pool_extract LEFT JOIN program_types USING (program_name)
    GROUP BY case_number
), in_shelter AS (
    SELECT case_number, max(CASE WHEN chronic_code = 'CH' THEN 'yes' ELSE 'no' END) AS verdict
    FROM shelter_extract
    GROUP BY case_number
), in_reviews AS (
    SELECT case_number, max(CASE WHEN chronic_code = 'CH' THEN 'yes' ELSE 'no' END) AS verdict
    FROM chronic_extract
    GROUP BY case_number
)
SELECT coalesce(in_pool.verdict, 'absent') AS by_program, coalesce(in_shelter.verdict, 'absent') AS by_code,
    coalesce(in_reviews.verdict, 'absent') AS by_review, count(*) AS clients
FROM in_pool FULL JOIN in_shelter USING (case_number) FULL JOIN in_reviews USING (case_number)
WHERE case_number IS NOT NULL
GROUP BY by_program, by_code, by_review
