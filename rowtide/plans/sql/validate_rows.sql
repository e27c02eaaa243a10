-- The failing columns of each exported line.
SELECT line_no, len(violations) = 0 AS is_valid, violations
FROM (
    SELECT line_no, list_filter([
        CASE WHEN user_id IS NULL THEN 'user_id' END,
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN product_name IS NULL OR length(product_name) > 255 THEN 'product_name' END,
        CASE WHEN product_price IS NULL THEN 'product_price' END,
        CASE WHEN event_type IS NULL OR length(event_type) > 50 THEN 'event_type' END,
        CASE WHEN event_time IS NULL THEN 'event_time' END
    ], lambda failing: failing IS NOT NULL) AS violations
    FROM {{conform_rows}}
)
