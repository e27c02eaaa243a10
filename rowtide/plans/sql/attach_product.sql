-- The inbox with the catalog's names and prices.
SELECT action_no, user_id, product_id, event_type, occurred_at, received_at,
    product_name, product_price
FROM activity_inbox LEFT JOIN product_catalog USING (product_id)
