-- The clients who on 30 June 2023 had been homeless for long enough to count as chronic.
WITH stays AS (
    SELECT case_number, program_name, start_date, end_date FROM pool_extract
    UNION
    SELECT case_number, program_name, start_date, end_date FROM shelter_extract
), covered AS (
    SELECT DISTINCT case_number,
        CAST(unnest(generate_series(
            start_date,
            CASE WHEN end_date BETWEEN start_date AND DATE '2023-06-30' THEN end_date ELSE DATE '2023-06-30' END,
            INTERVAL 1 DAY
        )) AS DATE) AS day
    FROM stays
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND start_date <= DATE '2023-06-30'
), runs AS (
    SELECT *, DATE '2023-06-30' - day - row_number() OVER (PARTITION BY case_number ORDER BY day DESC) + 1 AS days_off
    FROM covered
)
SELECT case_number,
    CAST(count(*) FILTER (days_off = 0) AS INT) AS current_days,
    count(DISTINCT days_off) FILTER (day >= DATE '2020-07-01') AS recent_episodes,
    count(*) FILTER (day >= DATE '2020-07-01') AS recent_days,
    CASE WHEN current_days >= 365 THEN 'continuous'
        WHEN recent_episodes >= 4 AND recent_days >= 365 THEN 'recurring' END AS basis,
    EXISTS (FROM chronic_extract AS review WHERE review.case_number = runs.case_number AND chronic_code = 'CH')
        AS reviewed_chronic
FROM runs
GROUP BY case_number
HAVING current_days > 0 AND basis IS NOT NULL
