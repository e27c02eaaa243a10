-- The fields that each distinct update changed.
SELECT db_name, table_name, id, log_file, log_pos, log_row,
    list_filter([
        CASE WHEN b.user_id IS DISTINCT FROM a.user_id THEN 'user_id' END,
        CASE WHEN b.product_id IS DISTINCT FROM a.product_id THEN 'product_id' END,
        CASE WHEN b.product_name IS DISTINCT FROM a.product_name THEN 'product_name' END,
        CASE WHEN b.product_price IS DISTINCT FROM a.product_price THEN 'product_price' END,
        CASE WHEN b.event_type IS DISTINCT FROM a.event_type THEN 'event_type' END,
        CASE WHEN b.event_time IS DISTINCT FROM a.event_time THEN 'event_time' END
    ], lambda changed: changed IS NOT NULL) AS changed_fields,
    (round(a.product_price::DOUBLE * 100) - round(b.product_price::DOUBLE * 100)) / 100
        AS price_delta
FROM (SELECT DISTINCT *, before_row AS b, after_row AS a FROM row_changes WHERE op = 'u')
