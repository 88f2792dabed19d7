-- The shelter clients with several values of a fixed attribute, and the latest value.
WITH recorded AS (
    SELECT case_number, start_date, 'dob' AS attribute_name, strftime(dob, '%Y-%m-%d') AS value FROM shelter_extract
    UNION ALL
    SELECT case_number, start_date, 'gender', gender FROM shelter_extract
    UNION ALL
    SELECT case_number, start_date, 'veteran_status', veteran_status FROM shelter_extract
)
SELECT case_number, attribute_name, count(DISTINCT value) AS distinct_values,
    first(value ORDER BY start_date DESC NULLS LAST, value) AS latest_value
FROM recorded
WHERE case_number IS NOT NULL AND value IS NOT NULL
GROUP BY case_number, attribute_name
HAVING count(DISTINCT value) > 1
