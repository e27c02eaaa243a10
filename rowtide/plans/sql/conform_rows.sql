-- The export's lines in the log's column types; null where the text has no accepted form.
WITH matched AS (
    SELECT line_no, product_name, event_type,
        regexp_extract(id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS id,
        regexp_extract(user_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS user_id,
        regexp_extract(product_id, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS product_id,
        TRY_CAST(regexp_extract(product_price,
            '^[[:space:]]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1
        ) AS FLOAT) AS price,
        regexp_extract(event_time,
            '^[[:space:]]*(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)([.]\d+)?[[:space:]]*$', 1) AS event_time
    FROM activity_dump
)
SELECT line_no, TRY_CAST(id AS BIGINT) AS id, TRY_CAST(user_id AS BIGINT) AS user_id,
    TRY_CAST(product_id AS BIGINT) AS product_id, product_name,
    CASE WHEN isfinite(price) THEN price END AS product_price, event_type,
    CASE WHEN event_time >= '0001' THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END
        AS event_time
FROM matched
