-- The pairs of products that share a basket.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (
        SELECT DISTINCT user_id, event_time::DATE AS event_date, product_id
        FROM user_activity_log WHERE event_type = 'purchase'
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_together,
    a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT (user_id, event_date)) FROM items) / (a.n * b.n) AS lift
FROM items AS a JOIN items AS b USING (user_id, event_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
