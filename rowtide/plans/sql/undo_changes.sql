-- The activity log without the changes made from 15 April 2024 on.
WITH first_changes AS (
    SELECT * FROM {{activity_changes}}
    WHERE op <> 'r' AND changed_at >= TIMESTAMP '2024-04-15'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_order) = 1
)
SELECT *, false AS restored FROM user_activity_log WHERE id NOT IN (SELECT id FROM first_changes)
UNION ALL BY NAME
SELECT id, before_row.*, true AS restored FROM first_changes WHERE op <> 'c'
