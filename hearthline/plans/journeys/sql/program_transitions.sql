-- The moves from each shelter stay to the client's next, by pair of programs.
WITH stays AS (
    SELECT DISTINCT case_number, program_name, start_date, end_date
    FROM shelter_extract
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND start_date IS NOT NULL
), steps AS (
    SELECT *, lead(program_name) OVER journey AS to_program, lead(start_date) OVER journey AS next_start
    FROM stays
    WINDOW journey AS (PARTITION BY case_number ORDER BY start_date, end_date NULLS LAST, program_name)
)
SELECT program_name AS from_program, to_program, count(*) AS moves, count(DISTINCT case_number) AS clients,
    count(*) / sum(count(*)) OVER (PARTITION BY program_name) AS move_share,
    avg(next_start - end_date) FILTER (end_date >= start_date) AS avg_gap_days
FROM steps
WHERE to_program IS NOT NULL
GROUP BY program_name, to_program
