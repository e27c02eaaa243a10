-- The topic of each logged change.
SELECT 'shop.' || db_name || '.' || table_name AS topic, id, op, log_file, log_pos, log_row
FROM row_changes
