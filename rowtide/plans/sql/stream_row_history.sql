-- Every version in the activity topic, with what closed it.
WITH changes AS (
    SELECT * FROM {{deliveries}}
    WHERE topic = 'shop.shop.user_activity_log'
    QUALIFY row_number() OVER (PARTITION BY id, op, place ORDER BY delivery_order DESC) = 1
)
SELECT id, op, log_file, log_pos, log_row,
    user_id, product_id, product_name, product_price, event_type, event_time,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
    lead(op) OVER in_order AS closed_by
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY delivery_order)
QUALIFY op <> 'd'
