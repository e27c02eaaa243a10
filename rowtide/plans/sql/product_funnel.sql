-- The users who reach each step from view to purchase, per product.
WITH viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY user_id, product_id)
        AS viewed_at
    FROM user_activity_log
), journeys AS (
    SELECT user_id, product_id, viewed_at,
        min(event_time) FILTER (event_type = 'add_to_cart' AND event_time >= viewed_at)
            AS carted_at,
        max(event_time) FILTER (event_type = 'purchase') AS bought_at
    FROM viewed
    GROUP BY ALL
)
SELECT product_id, count(viewed_at) AS n_viewed, count(carted_at) AS n_carted,
    count(*) FILTER (bought_at >= carted_at) AS n_bought,
    count(bought_at) FILTER (carted_at IS NULL OR bought_at < carted_at) AS n_other_buyers
FROM journeys
GROUP BY product_id
