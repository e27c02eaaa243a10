-- The messages that repair the stale replica.
SELECT 'shop.shop.user_activity_log' AS topic, id, seq, op, seq = 2 AS tombstone
FROM (SELECT *, unnest(range(1, if(op = 'd', 3, 2))) AS seq FROM {{diff_changes}})
