-- Household type by program against household type by composition.
WITH cleaned AS (
    SELECT DISTINCT * EXCLUDE (client_name, gender, race_ethnicity, dob, family_id)
    FROM shelter_extract
    WHERE case_number IS NOT NULL
), sized AS (
    SELECT *,
        (SELECT count(DISTINCT case_number) FROM cleaned WHERE family_name = this.family_name) AS household_size,
        (SELECT max(age) FROM cleaned WHERE family_name = this.family_name) AS oldest_age
    FROM cleaned AS this
), typed AS (
    SELECT *,
        CASE WHEN oldest_age > 24 AND household_size > 1 THEN 'Family'
            WHEN oldest_age > 24 THEN 'Single Adults' ELSE 'Youth' END AS household_type
    FROM sized
)
SELECT CASE WHEN relationship = 'Self/Head of Household' AND age BETWEEN 18 AND 24 THEN 'Youth'
        ELSE coalesce(shelter_type, 'Unmapped') END AS program_type,
    household_type AS composition_type, count(*) AS enrollments, count(DISTINCT case_number) AS clients
FROM typed
LEFT JOIN program_types USING (program_name)
GROUP BY program_type, composition_type
