-- Each user's products that were added and not bought since.
WITH items AS (
    SELECT user_id, product_id, max(event_time) FILTER (event_type = 'add_to_cart') AS added_at
    FROM {{stamp_event_time}}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
    HAVING added_at > coalesce(max(event_time) FILTER (event_type = 'purchase'), '-infinity')
)
SELECT user_id, list(product_id ORDER BY product_id) AS product_ids, count(*)::INT AS n_products,
    max(added_at) AS last_added_at
FROM items
GROUP BY user_id
