-- The valid actions with consecutive ids after the log's highest.
SELECT (SELECT coalesce(max(id), 0) FROM user_activity_log) + row_number() OVER (ORDER BY action_no)
        AS id,
    * EXCLUDE (action_no)
FROM {{valid_actions}}
