-- The shelter roster of June 2023, with households typed by composition.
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
), enrollments AS (
    SELECT typed.*, CASE WHEN chronic_code = 'CH' THEN 'Yes' END AS chronic_status, shelter_outcome AS exit_outcome
    FROM typed
    LEFT JOIN exit_reasons USING (dismissal_reason)
), dated AS (
    SELECT *,
        CASE WHEN exit_outcome = 'Housed' THEN end_date END AS move_in_date,
        CASE WHEN exit_outcome = 'Inactive' THEN end_date END AS inactive_date
    FROM enrollments
), enriched AS (
    SELECT *,
        count(*) OVER client AS client_enrollments,
        count(*) OVER client_type AS client_type_enrollments,
        min(start_date) OVER client AS first_identified_date,
        CASE WHEN count(*) OVER client_type > 1 AND start_date > min(start_date) OVER client
            THEN start_date END AS return_date,
        max(move_in_date) OVER client AS last_move_in_date,
        max(inactive_date) OVER client AS last_inactive_date
    FROM dated
    WINDOW client AS (PARTITION BY case_number), client_type AS (PARTITION BY case_number, household_type)
), listed AS (
    SELECT *,
        CASE WHEN start_date <= DATE '2023-06-30'
                AND (end_date IS NULL OR end_date < start_date OR end_date > DATE '2023-06-30') THEN 'active'
            WHEN end_date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30' THEN 'exited' END AS cohort
    FROM enriched
)
SELECT case_number, cohort, start_date, end_date, program_name, dismissal_reason, age, relationship, veteran_status,
    family_name, household_size, oldest_age, household_type, chronic_status, exit_outcome, move_in_date, inactive_date,
    client_enrollments, client_type_enrollments, first_identified_date, return_date, last_move_in_date,
    last_inactive_date
FROM listed
WHERE cohort IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY case_number
    ORDER BY start_date, cohort, end_date, program_name, dismissal_reason, age, relationship, veteran_status,
        chronic_code, family_name
) = 1
