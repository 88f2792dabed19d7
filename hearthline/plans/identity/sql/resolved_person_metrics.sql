-- The shelters' monthly flow figures by case number and by person.
WITH RECURSIVE identities AS (
    SELECT DISTINCT case_number, replace(lower(client_name), ' ', '') AS name, dob
    FROM shelter_extract
    WHERE case_number IS NOT NULL AND name <> '' AND dob <> DATE '1900-01-01'
), links AS (
    SELECT DISTINCT one.case_number AS source, other.case_number AS target
    FROM identities AS one JOIN identities AS other USING (name, dob)
), reach AS (
    SELECT case_number, case_number AS reached FROM shelter_extract WHERE case_number IS NOT NULL
    UNION
    SELECT case_number, target FROM reach JOIN links ON source = reached
), members AS (
    SELECT case_number, min(reached) AS person_id FROM reach GROUP BY case_number
), cleaned AS (
    SELECT * EXCLUDE (client_name, gender, race_ethnicity, dob) FROM shelter_extract
), both_bases AS (
    SELECT 'case_number' AS basis, * FROM cleaned
    UNION
    SELECT 'person', cleaned.* REPLACE (person_id AS case_number) FROM cleaned JOIN members USING (case_number)
), enrollments AS (
    SELECT both_bases.*, shelter_outcome AS exit_outcome,
        CASE WHEN relationship = 'Self/Head of Household' AND age BETWEEN 18 AND 24 THEN 'Youth'
            ELSE shelter_type END AS household_type
    FROM both_bases
    LEFT JOIN program_types USING (program_name)
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND household_type IS NOT NULL
), marked AS (
    SELECT *,
        count(*) OVER (PARTITION BY basis, case_number, household_type) > 1
            AND start_date > min(start_date) OVER (PARTITION BY basis, case_number) AS is_return
    FROM enrollments
), months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end,
        unnest(['case_number', 'person']) AS wanted_basis
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), monthly AS (
    SELECT *,
        start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end) AS active,
        start_date BETWEEN report_month AND month_end AS started,
        end_date BETWEEN report_month AND month_end AS exited
    FROM months
    LEFT JOIN marked ON basis = wanted_basis AND least(start_date, end_date) <= month_end
)
SELECT report_month, wanted_basis AS basis,
    count(*) FILTER (active) AS actively_homeless,
    count(DISTINCT case_number) FILTER (active) AS active_clients,
    count(*) FILTER (active AND started) AS newly_identified,
    count(*) FILTER (active AND started AND is_return) AS returned_to_active,
    count(*) FILTER (exited AND exit_outcome = 'Housed') AS housing_placements,
    count(*) FILTER (exited AND exit_outcome = 'Inactive') AS moved_to_inactive,
    count(*) FILTER (exited AND exit_outcome = 'No longer meets population criteria') AS ineligible_all,
    avg(end_date - start_date) FILTER (exited AND exit_outcome = 'Housed') AS avg_days_to_housing
FROM monthly
GROUP BY report_month, wanted_basis
