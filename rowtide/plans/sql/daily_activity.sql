-- The shop's figures per date.
WITH days AS (
    SELECT event_time::DATE AS event_date, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
        count(*) FILTER (event_type = 'view') AS n_views,
        count(*) FILTER (event_type = 'add_to_cart') AS n_carts,
        count(*) FILTER (event_type = 'purchase') AS n_purchases,
        sum(if(event_type = 'purchase', round(product_price::DOUBLE * 100), 0)) / 100 AS revenue
    FROM user_activity_log
    GROUP BY ALL
)
SELECT event_date, n_events, n_users,
    (SELECT count(DISTINCT user_id) FROM user_activity_log
        WHERE event_time::DATE BETWEEN event_date - 6 AND event_date) AS n_users_7d,
    n_views, n_carts, n_purchases, revenue
FROM days
