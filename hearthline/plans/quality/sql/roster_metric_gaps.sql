-- The shelters' figures for June 2023 over all enrollments, and over each client's roster row.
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
    SELECT *,
        count(*) OVER (PARTITION BY case_number, household_type) > 1
            AND start_date > min(start_date) OVER (PARTITION BY case_number) AS is_return
    FROM enrollments
), flagged AS (
    SELECT *,
        start_date <= DATE '2023-06-30'
            AND (end_date IS NULL OR end_date < start_date OR end_date > DATE '2023-06-30') AS active,
        start_date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30' AS started,
        end_date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30' AS exited
    FROM marked
), listed AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY case_number
        ORDER BY start_date, active IS NOT TRUE, end_date, program_name, dismissal_reason, age, relationship,
            veteran_status, chronic_code, family_name, family_id
    ) AS on_roster
    FROM flagged
    WHERE active OR exited
), counted AS (
    SELECT on_roster, unnest([
        CASE WHEN active THEN 'actively_homeless' END,
        CASE WHEN active AND started THEN 'newly_identified' END,
        CASE WHEN active AND started AND is_return THEN 'returned_to_active' END,
        CASE WHEN exited AND exit_outcome = 'Housed' THEN 'housing_placements' END,
        CASE WHEN exited AND exit_outcome = 'Inactive' THEN 'moved_to_inactive' END,
        CASE WHEN exited AND exit_outcome = 'No longer meets population criteria' THEN 'ineligible_all' END
    ]) AS metric
    FROM listed
), metrics AS (
    SELECT unnest([
        'actively_homeless', 'newly_identified', 'returned_to_active', 'housing_placements', 'moved_to_inactive',
        'ineligible_all'
    ]) AS metric
)
SELECT metric, count(on_roster) AS from_enrollments, count(*) FILTER (on_roster) AS from_roster,
    count(*) FILTER (NOT on_roster) AS hidden
FROM metrics LEFT JOIN counted USING (metric)
GROUP BY metric
