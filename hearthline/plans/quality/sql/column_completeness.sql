-- Per shelter program and field, the rows that leave it null or blank.
WITH cells AS (
    SELECT program_name, 'case_number' AS column_name, CAST(case_number AS VARCHAR) AS value FROM shelter_extract
    UNION ALL
    SELECT program_name, 'client_name', client_name FROM shelter_extract
    UNION ALL
    SELECT program_name, 'family_name', family_name FROM shelter_extract
    UNION ALL
    SELECT program_name, 'relationship', relationship FROM shelter_extract
    UNION ALL
    SELECT program_name, 'dob', CAST(dob AS VARCHAR) FROM shelter_extract
    UNION ALL
    SELECT program_name, 'age', CAST(age AS VARCHAR) FROM shelter_extract
    UNION ALL
    SELECT program_name, 'veteran_status', veteran_status FROM shelter_extract
    UNION ALL
    SELECT program_name, 'chronic_code', chronic_code FROM shelter_extract
    UNION ALL
    SELECT program_name, 'start_date', CAST(start_date AS VARCHAR) FROM shelter_extract
)
SELECT program_name, column_name, count(*) AS total_rows,
    count(*) FILTER (value IS NULL OR replace(value, ' ', '') = '') AS missing_rows,
    missing_rows / total_rows AS missing_share
FROM cells
GROUP BY program_name, column_name
