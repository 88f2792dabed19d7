-- The distinct changes per day of edit and kind, and how late they arrived.
WITH delays AS (
    SELECT DISTINCT change_id, CAST(changed_at AS DATE) AS change_date, change_kind,
        (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 AS delay
    FROM enrollment_changes
)
SELECT change_date, change_kind, count(*) AS changes, count(*) FILTER (delay > 86400) AS late_changes,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY change_date, change_kind
