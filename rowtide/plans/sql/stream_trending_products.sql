-- The three most viewed products of each hour that starts on a quarter.
WITH windowed AS (
    SELECT product_id,
        time_bucket(INTERVAL 15 MINUTE, event_time) - unnest([0, 15, 30, 45]) * INTERVAL 1 MINUTE
            AS window_start
    FROM {{stamp_event_time}}
    WHERE event_type = 'view' AND product_id IS NOT NULL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT AS place,
    product_id, count(*) AS n_views
FROM windowed
GROUP BY window_start, product_id
QUALIFY place <= 3
