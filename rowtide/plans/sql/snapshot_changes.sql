-- Each log row as a snapshot read.
SELECT id, 'shop' AS db_name, 'user_activity_log' AS table_name, 'r' AS op,
    CASE WHEN false THEN image END AS before_row, image AS after_row,
    'binlog.000001' AS log_file, 4::BIGINT AS log_pos, 0 AS log_row
FROM {{activity_images}}
