-- Each cart addition, and whether a purchase followed within a day.
SELECT *, EXISTS (
    SELECT 1 FROM user_activity_log AS p
    WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.product_id = c.product_id
        AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
) AS bought
FROM user_activity_log AS c
WHERE event_type = 'add_to_cart'
