-- How often each value of the shelter report's derived categories occurs.
WITH enrollments AS (
    SELECT cleaned.*,
        CASE WHEN relationship = 'Self/Head of Household' AND age BETWEEN 18 AND 24 THEN 'Youth'
            ELSE shelter_type END AS household_type,
        CASE WHEN chronic_code = 'CH' THEN 'Yes' END AS chronic_status,
        shelter_outcome AS exit_outcome
    FROM (SELECT DISTINCT * EXCLUDE (client_name, gender, race_ethnicity, dob) FROM shelter_extract) AS cleaned
    LEFT JOIN program_types USING (program_name)
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND household_type IS NOT NULL
), attributes AS (
    SELECT 'household_type' AS attribute_name, household_type AS attribute_value FROM enrollments
    UNION ALL
    SELECT 'client_type_enrollments', CAST(count(*) OVER (PARTITION BY case_number, household_type) AS VARCHAR)
    FROM enrollments
    UNION ALL
    SELECT 'chronic_status', chronic_status FROM enrollments
    UNION ALL
    SELECT 'exit_outcome', exit_outcome FROM enrollments
)
SELECT attribute_name, attribute_value, count(*) AS enrollments,
    row_number() OVER (PARTITION BY attribute_name ORDER BY count(*) DESC, attribute_value) AS frequency_rank
FROM attributes
WHERE attribute_value IS NOT NULL
GROUP BY attribute_name, attribute_value
