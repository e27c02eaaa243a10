-- How often a view of one product was followed, within half an hour, by a view of another.
SELECT came_from, product_id, count(*) AS weight
FROM (
    SELECT product_id, lag(product_id) OVER in_order AS came_from
    FROM user_activity_log
    WHERE event_type = 'view'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_time, id)
    QUALIFY came_from <> product_id
        AND event_time - lag(event_time) OVER in_order <= INTERVAL 1800 SECOND
)
GROUP BY ALL
