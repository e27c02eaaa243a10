-- The ids, users and products in more than 0.4% of the activity log's changes, repeats included.
WITH traffic AS (
    SELECT id, CASE WHEN op = 'd' THEN before_row ELSE after_row END AS image
    FROM row_changes
    WHERE db_name = 'shop' AND table_name = 'user_activity_log'
)
SELECT dimension, hot_value, count(*) AS approx_count
FROM (
    SELECT unnest(['id', 'user_id', 'product_id']) AS dimension,
        unnest([id, image.user_id, image.product_id]) AS hot_value
    FROM traffic
)
WHERE hot_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 0.004 * (SELECT count(*) FROM traffic)
