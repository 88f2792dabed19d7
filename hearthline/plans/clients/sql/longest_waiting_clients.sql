-- The five clients who had waited longest in each pool program on 30 June 2023.
SELECT program_name,
    CAST(row_number() OVER (PARTITION BY program_name ORDER BY min(start_date), case_number) AS INT) AS list_position,
    case_number,
    min(start_date) AS waiting_since,
    CAST(DATE '2023-06-30' - min(start_date) AS INT) AS days_waiting
FROM pool_extract
JOIN program_types USING (program_name)
WHERE case_number IS NOT NULL AND pool_type IS NOT NULL
    AND start_date <= DATE '2023-06-30' AND (end_date IS NULL OR end_date < start_date OR end_date > DATE '2023-06-30')
GROUP BY program_name, case_number
QUALIFY list_position <= 5
