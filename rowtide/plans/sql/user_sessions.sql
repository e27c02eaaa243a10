-- Each user's visits.
WITH marked AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER in_order > INTERVAL 1800 SECOND, true)
        AS opens
    FROM user_activity_log
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time, id)
        AS session_no
    FROM marked
)
SELECT user_id, session_no, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS n_events, count(DISTINCT product_id) AS n_products,
    first(product_id ORDER BY event_time, id) AS entry_product_id,
    sum(if(event_type = 'purchase', round(product_price::DOUBLE * 100), 0)) / 100 AS revenue
FROM numbered
GROUP BY ALL
