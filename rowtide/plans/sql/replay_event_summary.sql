-- Events, users and value per event type in the replayed activity topic.
SELECT event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
    sum(round(product_price::DOUBLE * 100)) / 100 AS total_price
FROM {{replicate_topics}}
WHERE topic = 'shop.shop.user_activity_log'
GROUP BY event_type
