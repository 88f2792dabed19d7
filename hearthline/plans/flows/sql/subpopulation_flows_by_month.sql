-- The shelters' monthly stock, inflow and exits per subpopulation.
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
), months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), monthly AS (
    SELECT *,
        start_date <= month_end AND (end_date IS NULL OR end_date < start_date OR end_date > month_end) AS active,
        start_date BETWEEN report_month AND month_end AS started,
        end_date BETWEEN report_month AND month_end AS exited
    FROM months
    LEFT JOIN enrollments ON least(start_date, end_date) <= month_end
), segmented AS (
    SELECT *, unnest(['all', 'singles', 'youth', 'families', 'veterans', 'chronic', 'chronic_veterans']) AS segment
    FROM monthly
), judged AS (
    SELECT *,
        CASE segment
            WHEN 'all' THEN true
            WHEN 'singles' THEN household_type = 'Single Adults'
            WHEN 'youth' THEN household_type = 'Youth'
            WHEN 'families' THEN household_type = 'Family'
            WHEN 'veterans' THEN veteran_status = 'Yes'
            WHEN 'chronic' THEN chronic_code = 'CH'
            ELSE veteran_status = 'Yes' AND chronic_code = 'CH'
        END AS belongs
    FROM segmented
)
SELECT report_month, segment,
    count(*) FILTER (belongs AND active) AS actively_homeless,
    count(*) FILTER (belongs AND active AND started) AS newly_identified,
    count(*) FILTER (belongs AND exited AND exit_outcome = 'Housed') AS housing_placements,
    count(*) FILTER (belongs AND exited AND exit_outcome = 'Inactive') AS moved_to_inactive,
    count(*) FILTER (belongs AND exited AND exit_outcome = 'No longer meets population criteria') AS ineligible
FROM judged
GROUP BY report_month, segment
