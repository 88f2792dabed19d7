-- Housing results per assessment instrument and band of scores.
WITH scored AS (
    SELECT start_date, end_date, dismissal_reason,
        max(family_score) FILTER (family_score BETWEEN 0 AND 80) AS family_need,
        max(single_score) FILTER (single_score BETWEEN 0 AND 60) AS single_need
    FROM assessment_extract
    WHERE case_number IS NOT NULL AND start_date IS NOT NULL
    GROUP BY case_number, program_name, start_date, end_date, dismissal_reason
)
SELECT CASE WHEN family_need IS NOT NULL THEN 'family' WHEN single_need IS NOT NULL THEN 'single'
        ELSE 'none' END AS instrument,
    coalesce(family_need // 10 * 10, single_need // 10 * 10, -1) AS score_band,
    count(*) AS stays,
    count(end_date) AS exits,
    count(end_date) FILTER (pool_outcome = 'Housed') AS placements,
    avg(end_date - start_date) FILTER (pool_outcome = 'Housed') AS avg_days_to_housing
FROM scored
LEFT JOIN exit_reasons USING (dismissal_reason)
GROUP BY instrument, score_band
