-- Purchase images added minus those taken back, per product.
WITH images AS (
    SELECT after_row.*, 1 AS direction FROM {{activity_changes}} WHERE op IN ('c', 'u')
    UNION ALL
    SELECT before_row.*, -1 FROM {{activity_changes}} WHERE op IN ('u', 'd')
)
SELECT product_id, sum(direction)::BIGINT AS net_purchases,
    coalesce(sum(direction * round(product_price::DOUBLE * 100)::HUGEINT), 0) / 100 AS net_revenue
FROM images
WHERE event_type = 'purchase' AND product_id IS NOT NULL
GROUP BY product_id
