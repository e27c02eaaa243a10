-- Each purchase with the views of the week before it.
SELECT p.id, p.user_id, p.product_id, count(v.id) AS n_views,
    last(v.id ORDER BY v.event_time, v.id) AS view_id,
    min(date_diff('second', v.event_time, p.event_time)) AS seconds_to_buy
FROM (SELECT * FROM user_activity_log WHERE event_type = 'purchase') AS p
LEFT JOIN (SELECT * FROM user_activity_log WHERE event_type = 'view') AS v
    ON v.user_id = p.user_id AND v.product_id = p.product_id
    AND v.event_time BETWEEN p.event_time - INTERVAL 604800 SECOND AND p.event_time
GROUP BY ALL
