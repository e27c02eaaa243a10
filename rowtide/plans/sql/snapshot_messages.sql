-- What the snapshot message of each log row says.
SELECT id, 'shop.shop.user_activity_log' AS topic, 'r' AS op, 'binlog.000001' AS log_file,
    4::BIGINT AS log_pos, product_name, epoch_ms(event_time) AS event_ms
FROM user_activity_log
