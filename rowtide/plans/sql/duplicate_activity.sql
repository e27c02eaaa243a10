-- The log rows that equal one with a lower id.
SELECT id, min(id) OVER copies AS kept_id, count(*) OVER copies AS n_copies
FROM user_activity_log
WINDOW copies AS (
    PARTITION BY user_id, product_id, product_name, product_price, event_type, event_time
)
QUALIFY id > kept_id
