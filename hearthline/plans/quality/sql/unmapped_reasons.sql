-- Per extract and program, the dismissal reasons that have no outcome.
WITH unmapped AS (
    SELECT DISTINCT 'pool' AS extract_name, case_number, program_name, start_date, end_date, dismissal_reason
    FROM pool_extract
    WHERE dismissal_reason NOT IN (SELECT dismissal_reason FROM exit_reasons WHERE pool_outcome IS NOT NULL)
    UNION ALL
    SELECT DISTINCT 'shelter' AS extract_name, case_number, program_name, start_date, end_date, dismissal_reason
    FROM shelter_extract
    WHERE dismissal_reason NOT IN (SELECT dismissal_reason FROM exit_reasons WHERE shelter_outcome IS NOT NULL)
)
SELECT extract_name, program_name, dismissal_reason, count(*) AS enrollments, max(end_date) AS last_end_date,
    provider AS pending_provider
FROM unmapped
LEFT JOIN pending_reasons USING (dismissal_reason)
WHERE dismissal_reason IS NOT NULL
GROUP BY extract_name, program_name, dismissal_reason, provider
