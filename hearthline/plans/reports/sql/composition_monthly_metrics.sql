-- The shelters' figures for June 2023, with households typed by composition.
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
        end_date BETWEEN DATE '2023-06-01' AND DATE '2023-06-30' AS exited,
        exited AND exit_outcome = 'No longer meets population criteria' AS ineligible
    FROM marked
)
SELECT count(*) FILTER (active) AS actively_homeless,
    count(*) FILTER (active AND started) AS newly_identified,
    count(*) FILTER (active AND started AND is_return) AS returned_to_active,
    count(*) FILTER (exited AND exit_outcome = 'Housed') AS housing_placements,
    count(*) FILTER (exited AND exit_outcome = 'Inactive') AS moved_to_inactive,
    avg(end_date - start_date) FILTER (exited AND exit_outcome = 'Housed') AS avg_days_to_housing,
    count(*) FILTER (ineligible) AS ineligible_all,
    count(*) FILTER (ineligible AND household_type = 'Single Adults') AS ineligible_singles,
    count(*) FILTER (ineligible AND household_type = 'Youth') AS ineligible_youth,
    count(*) FILTER (ineligible AND household_type = 'Family') AS ineligible_families,
    count(*) FILTER (ineligible AND veteran_status = 'Yes') AS ineligible_veterans,
    count(*) FILTER (ineligible AND chronic_status = 'Yes') AS ineligible_chronic,
    count(*) FILTER (ineligible AND chronic_status = 'Yes' AND veteran_status = 'Yes') AS ineligible_chronic_veterans
FROM flagged
