-- Each product's runs of rows with one price.
WITH starts AS (
    SELECT *, row_number() OVER in_order AS row_no, count(*) OVER (PARTITION BY product_id) AS n
    FROM user_activity_log
    WINDOW in_order AS (PARTITION BY product_id ORDER BY event_time, id)
    QUALIFY product_price IS DISTINCT FROM lag(product_price) OVER in_order
)
SELECT product_id, row_number() OVER periods AS period_no, product_price, event_time AS valid_from,
    lead(event_time) OVER periods AS valid_to,
    coalesce(lead(row_no) OVER periods, n + 1) - row_no AS n_events
FROM starts
WINDOW periods AS (PARTITION BY product_id ORDER BY row_no)
