-- The visits in the inbox.
WITH marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        > INTERVAL 1800 SECOND AS opens
    FROM {{stamp_event_time}}
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
    FROM marked
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n_actions,
    count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM numbered
GROUP BY user_id, session_no
