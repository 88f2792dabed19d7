-- The pool's exits and placements for every combination of gender, race and ethnicity.
WITH ended AS (
    SELECT start_date, end_date, dismissal_reason,
        CASE count(DISTINCT gender) WHEN 0 THEN 'Missing' WHEN 1 THEN min(gender)
            ELSE 'Multiple' END AS gender,
        CASE count(DISTINCT race) WHEN 0 THEN 'Missing' WHEN 1 THEN min(race)
            ELSE 'Multiple' END AS race,
        CASE count(DISTINCT ethnicity) WHEN 0 THEN 'Missing' WHEN 1 THEN min(ethnicity)
            ELSE 'Multiple' END AS ethnicity
    FROM pool_extract
    WHERE case_number IS NOT NULL AND year(end_date) IN (2022, 2023)
    GROUP BY case_number, program_name, start_date, end_date, dismissal_reason
)
SELECT gender, race, ethnicity, count(*) AS exits, count(*) FILTER (pool_outcome = 'Housed') AS placements,
    placements / nullif(exits, 0) AS placement_rate,
    avg(end_date - start_date) FILTER (pool_outcome = 'Housed') AS avg_days_to_housing
FROM ended
LEFT JOIN exit_reasons USING (dismissal_reason)
GROUP BY CUBE (gender, race, ethnicity)
