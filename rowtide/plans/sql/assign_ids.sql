-- The inbox numbered in order of receipt, after the log's highest id.
SELECT action_no, user_id, product_id, event_type, occurred_at, received_at,
    (SELECT coalesce(max(id), 0) FROM user_activity_log)
        + row_number() OVER (ORDER BY received_at, action_no) AS id
FROM activity_inbox
