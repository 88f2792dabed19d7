-- The pool clients whose active programs differ between the ends of May and June 2023.
WITH program_sets AS (
    SELECT case_number,
        list_sort(list(DISTINCT program_name) FILTER (
            start_date <= DATE '2023-05-31'
                AND (end_date IS NULL OR end_date < start_date OR end_date > DATE '2023-05-31')
        )) AS in_may,
        list_sort(list(DISTINCT program_name) FILTER (
            start_date <= DATE '2023-06-30'
                AND (end_date IS NULL OR end_date < start_date OR end_date > DATE '2023-06-30')
        )) AS in_june
    FROM pool_extract
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL
    GROUP BY case_number
)
SELECT case_number,
    CASE WHEN in_may IS NULL THEN 'joined' WHEN in_june IS NULL THEN 'left' ELSE 'moved' END AS difference,
    array_to_string(in_may, '|') AS previous_programs,
    array_to_string(in_june, '|') AS current_programs
FROM program_sets
WHERE in_may IS DISTINCT FROM in_june
