-- The activity log's changes, within the delivered stretch, that were not delivered exactly once.
WITH delivered AS (SELECT * FROM {{deliveries}} WHERE topic = 'shop.shop.user_activity_log')
SELECT id, op, c.log_file, c.log_pos, c.log_row,
    count(msg_offset) AS n_deliveries, min(appended_at) AS first_delivered_at
FROM {{activity_changes}} AS c LEFT JOIN delivered USING (id, op, place)
WHERE op <> 'r'
    AND place BETWEEN (SELECT min(place) FROM delivered) AND (SELECT max(place) FROM delivered)
GROUP BY ALL
HAVING n_deliveries <> 1
