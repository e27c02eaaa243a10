-- The activity log at the start of 1 March 2024.
SELECT id, user_id, product_id, product_name, product_price, event_type, event_time
FROM {{deliveries}}
WHERE topic = 'shop.shop.user_activity_log' AND changed_at <= TIMESTAMP '2024-03-01'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_order DESC) = 1 AND op <> 'd'
