-- The Kaplan-Meier curve of time to housing per household type of the pool.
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
), waits AS (
    SELECT household_type,
        end_date BETWEEN start_date AND DATE '2023-12-31' AS ended,
        CAST(CASE WHEN ended THEN end_date ELSE DATE '2023-12-31' END - start_date AS INT) AS days_waited,
        ended AND exit_outcome = 'Housed' AS placed
    FROM enrollments
    WHERE year(start_date) IN (2022, 2023)
), steps AS (
    SELECT household_type, days_waited,
        (SELECT count(*) FROM waits WHERE household_type = this.household_type AND days_waited >= this.days_waited)
            AS at_risk,
        count(*) AS housed
    FROM waits AS this
    WHERE placed
    GROUP BY household_type, days_waited
)
SELECT *, product(1 - housed / at_risk) OVER (PARTITION BY household_type ORDER BY days_waited) AS unhoused_share
FROM steps
