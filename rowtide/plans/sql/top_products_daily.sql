-- Each date's five products with the most revenue.
WITH sales AS (
    SELECT event_time::DATE AS event_date, product_id,
        last(product_name ORDER BY event_time, id) AS product_name, count(*) AS n_purchases,
        sum(round(product_price::DOUBLE * 100)) / 100 AS revenue
    FROM user_activity_log
    WHERE event_type = 'purchase'
    GROUP BY ALL
)
SELECT event_date,
    row_number() OVER (PARTITION BY event_date ORDER BY revenue DESC, product_id)::INT AS place,
    product_id, product_name, n_purchases, revenue
FROM sales
QUALIFY place <= 5
