-- The pool enrollments that occur in several rows, and where their copies differ.
SELECT case_number, veteran_status, program_name, start_date, end_date, dismissal_reason,
    count(*) AS copies,
    count(DISTINCT [client_name, ethnicity, family_name, gender, race, relationship]) AS distinct_copies,
    nullif(concat_ws(
        ',',
        CASE WHEN count(DISTINCT [client_name]) > 1 THEN 'client_name' END,
        CASE WHEN count(DISTINCT [ethnicity]) > 1 THEN 'ethnicity' END,
        CASE WHEN count(DISTINCT [family_name]) > 1 THEN 'family_name' END,
        CASE WHEN count(DISTINCT [gender]) > 1 THEN 'gender' END,
        CASE WHEN count(DISTINCT [race]) > 1 THEN 'race' END,
        CASE WHEN count(DISTINCT [relationship]) > 1 THEN 'relationship' END
    ), '') AS differing_columns
FROM pool_extract
GROUP BY case_number, veteran_status, program_name, start_date, end_date, dismissal_reason
HAVING count(*) > 1
