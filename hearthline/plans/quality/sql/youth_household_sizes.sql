-- The household sizes of the rows that the composition rule calls youth.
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
SELECT household_size, count(*) AS enrollments, count(DISTINCT family_name) AS households
FROM typed
WHERE household_type = 'Youth'
GROUP BY household_size
