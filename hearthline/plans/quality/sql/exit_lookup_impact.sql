-- The pool's monthly exits by outcome under three readings of the dismissal reasons.
WITH enrollments AS (
    SELECT cleaned.*, pool_type AS household_type,
        CASE WHEN chronic_program AND veteran_status IS DISTINCT FROM 'Yes' THEN 'Yes' END AS chronic_status,
        pool_outcome AS exit_outcome
    FROM (
        SELECT DISTINCT case_number, veteran_status, program_name, start_date, end_date, dismissal_reason
        FROM pool_extract
    ) AS cleaned
    JOIN program_types USING (program_name)
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE case_number IS NOT NULL AND pool_type IS NOT NULL
), months AS (
    SELECT CAST(first_day AS DATE) AS report_month, last_day(first_day) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2023-12-01', INTERVAL 1 MONTH) AS series(first_day)
), grid AS (
    SELECT *, unnest(['base', 'extended', 'blank_inactive']) AS scenario FROM months
), exits AS (
    SELECT report_month, scenario, case_number,
        CASE WHEN scenario = 'extended' THEN shelter_outcome
            WHEN scenario = 'blank_inactive' AND dismissal_reason IS NULL THEN 'Inactive'
            ELSE exit_outcome END AS outcome
    FROM grid
    LEFT JOIN enrollments ON end_date BETWEEN report_month AND month_end
    LEFT JOIN exit_reasons USING (dismissal_reason)
)
SELECT report_month, scenario,
    count(case_number) FILTER (outcome = 'Housed') AS housed,
    count(case_number) FILTER (outcome = 'Inactive') AS inactive,
    count(case_number) FILTER (outcome = 'No longer meets population criteria') AS ineligible,
    count(case_number) - housed - inactive - ineligible AS uncounted
FROM exits
GROUP BY report_month, scenario
