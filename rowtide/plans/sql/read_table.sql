-- The log with the date of each row's folder.
SELECT *, event_time::DATE AS event_date FROM user_activity_log
