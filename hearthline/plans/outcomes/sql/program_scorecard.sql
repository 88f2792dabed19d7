-- Reach and housing results of 2023 per shelter program, per provider and in all.
WITH stays AS (
    SELECT DISTINCT case_number, program_name, start_date, end_date, dismissal_reason
    FROM shelter_extract
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND start_date IS NOT NULL
), kept AS (
    SELECT *, year(end_date) = 2023 AS exited, exited AND shelter_outcome = 'Housed' AS placed
    FROM stays
    JOIN program_types USING (program_name)
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE shelter_type IS NOT NULL AND start_date <= DATE '2023-12-31'
        AND (end_date IS NULL OR end_date < start_date OR end_date > DATE '2022-12-31')
)
SELECT CASE grouping(provider, program_name) WHEN 0 THEN 'program' WHEN 1 THEN 'provider' ELSE 'system' END AS grain,
    provider, program_name, count(DISTINCT case_number) AS clients, count(*) AS stays,
    count(*) FILTER (exited) AS exits, count(*) FILTER (placed) AS placements,
    placements / nullif(exits, 0) AS placement_rate,
    avg(end_date - start_date) FILTER (placed) AS avg_days_to_housing
FROM kept
GROUP BY ROLLUP (provider, program_name)
