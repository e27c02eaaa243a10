-- The inbox's actions that the log accepts, as log rows without an id.
SELECT action_no, user_id, product_id, product_name,
    TRY_CAST(product_price AS FLOAT) AS product_price, event_type, event_time
FROM {{stamp_event_time}} JOIN product_catalog USING (product_id)
WHERE user_id IS NOT NULL AND length(product_name) <= 255 AND length(event_type) <= 50
    AND isfinite(TRY_CAST(product_price AS FLOAT))
