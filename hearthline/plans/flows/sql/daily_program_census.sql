-- The active stays, their clients and the arrivals of each shelter program on each day.
WITH stays AS (
    SELECT DISTINCT case_number, program_name, start_date, end_date
    FROM shelter_extract
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND start_date IS NOT NULL
), grid AS (
    SELECT program_name,
        CAST(unnest(generate_series(DATE '2022-01-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS census_date
    FROM program_types
    WHERE shelter_type IS NOT NULL
), daily AS (
    SELECT *,
        start_date <= census_date AND (end_date IS NULL OR end_date < start_date OR end_date > census_date) AS active
    FROM grid LEFT JOIN stays USING (program_name)
)
SELECT program_name, census_date,
    count(*) FILTER (active) AS active_stays,
    count(DISTINCT case_number) FILTER (active) AS active_clients,
    count(*) FILTER (start_date = census_date) AS arrivals
FROM daily
GROUP BY program_name, census_date
