-- Per shelter program, the placements followed by a new start within 90 and 180 days.
WITH placed AS (
    SELECT DISTINCT case_number, program_name, end_date
    FROM shelter_extract
    JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND shelter_outcome = 'Housed'
        AND end_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
), starts AS (
    SELECT case_number, start_date FROM shelter_extract UNION SELECT case_number, start_date FROM pool_extract
), followed AS (
    SELECT program_name,
        (SELECT min(start_date) FROM starts WHERE case_number = placed.case_number AND start_date > placed.end_date)
            - end_date AS days
    FROM placed
)
SELECT program_name, count(*) AS placements, count(*) FILTER (days <= 90) AS returned_90,
    count(*) FILTER (days <= 180) AS returned_180, avg(days) FILTER (days <= 180) AS avg_days_to_return
FROM followed
GROUP BY program_name
