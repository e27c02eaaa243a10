-- The inbox with each action's time in whole seconds.
SELECT action_no, user_id, product_id, event_type, occurred_at, received_at,
    date_trunc('second', coalesce(occurred_at, received_at)) AS event_time
FROM activity_inbox
