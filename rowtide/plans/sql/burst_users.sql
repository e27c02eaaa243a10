-- The users with twenty or more events within a minute.
WITH bursts AS (
    SELECT user_id, event_time, count(*) OVER (
        PARTITION BY user_id ORDER BY event_time
        RANGE BETWEEN INTERVAL 59 SECOND PRECEDING AND CURRENT ROW
    ) AS n
    FROM user_activity_log
    QUALIFY n >= 20
)
SELECT user_id, max(n) AS peak_load, first(event_time ORDER BY n DESC, event_time) AS peak_at,
    count(*) AS n_burst_events
FROM bursts
GROUP BY user_id
