-- Each cart addition with each purchase of that item in the hour after it.
SELECT c.action_no AS cart_no, p.action_no AS purchase_no, user_id, product_id,
    date_diff('second', c.event_time, p.event_time) AS seconds_to_buy
FROM {{stamp_event_time}} AS c JOIN {{stamp_event_time}} AS p USING (user_id, product_id)
WHERE c.event_type = 'add_to_cart' AND p.event_type = 'purchase'
    AND seconds_to_buy BETWEEN 0 AND 3600
