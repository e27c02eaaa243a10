-- Each buyer's recency, frequency and revenue with their scores.
WITH buyers AS (
    SELECT user_id,
        ((SELECT max(event_time) FROM user_activity_log)::DATE - max(event_time)::DATE)::INT
            AS recency_days,
        count(*) AS n_purchases, sum(round(product_price::DOUBLE * 100)) / 100 AS revenue
    FROM user_activity_log
    WHERE event_type = 'purchase'
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
