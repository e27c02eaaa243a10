-- The distinct logged changes of the activity log.
SELECT * FROM {{ordered_changes}}
WHERE db_name = 'shop' AND table_name = 'user_activity_log'
