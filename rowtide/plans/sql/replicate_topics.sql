-- The current rows of each topic.
SELECT topic, id, user_id, product_id, product_name, product_price, event_type, event_time
FROM {{last_deliveries}}
WHERE op <> 'd'
