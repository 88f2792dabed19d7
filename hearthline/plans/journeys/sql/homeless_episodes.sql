-- Each client's runs of consecutive days covered by a pool or shelter stay.
WITH stays AS (
    SELECT case_number, program_name, start_date, end_date FROM pool_extract
    UNION
    SELECT case_number, program_name, start_date, end_date FROM shelter_extract
), stay_days AS (
    SELECT case_number, start_date,
        CAST(unnest(generate_series(
            start_date,
            CASE WHEN end_date BETWEEN start_date AND DATE '2023-12-31' THEN end_date ELSE DATE '2023-12-31' END,
            INTERVAL 1 DAY
        )) AS DATE) AS day
    FROM stays
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND start_date <= DATE '2023-12-31'
), covered AS (
    SELECT case_number, day, count(*) FILTER (day = start_date) AS starts,
        day - CAST(row_number() OVER (PARTITION BY case_number ORDER BY day) AS INT) AS run
    FROM stay_days
    GROUP BY case_number, day
)
SELECT case_number, row_number() OVER runs AS episode_number, min(day) AS first_day, max(day) AS last_day,
    CAST(count(*) AS INT) AS days_homeless, CAST(sum(starts) AS BIGINT) AS stays,
    CAST(min(day) - lag(max(day)) OVER runs - 1 AS INT) AS gap_days
FROM covered
GROUP BY case_number, run
WINDOW runs AS (PARTITION BY case_number ORDER BY run)
