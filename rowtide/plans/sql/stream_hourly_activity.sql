-- The inbox's actions, users and catalog value per hour and event type.
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS n_actions,
    count(DISTINCT user_id) AS n_users, count(*) - count(product_price) AS n_unpriced,
    coalesce(sum(cents), 0) / 100 AS total_price
FROM {{stamp_event_time}}
LEFT JOIN (
    SELECT *, round(100 * coalesce(
        TRY_CAST(product_price::VARCHAR AS DECIMAL(38, 2))::DOUBLE, product_price
    )) AS cents
    FROM product_catalog WHERE isfinite(TRY_CAST(product_price AS FLOAT))
) USING (product_id)
WHERE event_type IS NOT NULL
GROUP BY ALL
