-- For each entry to the pool, how the client's earlier enrollments ended.
WITH earlier AS (
    SELECT entry.*, past.start_date AS past_start, past.end_date AS past_end, pool_outcome,
        max(past.end_date) OVER (PARTITION BY entry.case_number, entry.start_date) AS last_end
    FROM (SELECT DISTINCT case_number, start_date FROM pool_extract) AS entry
    LEFT JOIN pool_extract AS past ON past.case_number = entry.case_number AND past.start_date < entry.start_date
    LEFT JOIN exit_reasons USING (dismissal_reason)
    WHERE entry.case_number IS NOT NULL AND entry.start_date IS NOT NULL
), origins AS (
    SELECT case_number, start_date, last_end,
        CASE WHEN count(past_start) = 0 THEN 'new'
            WHEN bool_or(past_end IS NULL OR past_end < past_start OR past_end > start_date) THEN 'still_active'
            WHEN bool_or(past_end = last_end AND pool_outcome = 'Housed') THEN 'from_housing'
            WHEN bool_or(past_end = last_end AND pool_outcome = 'Inactive') THEN 'from_inactive'
            ELSE 'from_other' END AS origin
    FROM earlier
    GROUP BY case_number, start_date, last_end
)
SELECT case_number, start_date, origin,
    CASE WHEN origin LIKE 'from%' THEN last_end END AS prior_exit_date,
    CAST(start_date - prior_exit_date AS INT) AS days_away
FROM origins
