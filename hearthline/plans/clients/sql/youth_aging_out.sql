-- The shelter clients whose first adult row starts after their first youth row.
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
), marked AS (
    SELECT *, household_type = 'Youth' AS youth, household_type <> 'Youth' AND age > 24 AS adult
    FROM enrollments
    WHERE start_date IS NOT NULL
)
SELECT case_number,
    min(start_date) FILTER (youth) AS first_youth_date,
    min(start_date) FILTER (adult) AS first_adult_date,
    first(household_type ORDER BY start_date, household_type) FILTER (adult) AS adult_type,
    count(*) FILTER (youth) AS youth_enrollments,
    count(*) FILTER (adult) AS adult_enrollments
FROM marked
GROUP BY case_number
HAVING first_adult_date > first_youth_date
