-- The cart additions, at least a day old, that no purchase followed within a day.
SELECT id, user_id, product_id, product_price, event_time
FROM {{cart_outcomes}}
WHERE NOT bought
    AND event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM user_activity_log)
