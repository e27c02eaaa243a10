-- The log's rows as snapshot reads, and the ingested actions as inserts.
SELECT id, 'shop.shop.user_activity_log' AS topic, op, log_file, log_pos,
    user_id, product_id, product_name, product_price, event_type, event_time
FROM (
    SELECT *, 'r' AS op, 'binlog.000001' AS log_file, 4 AS log_pos FROM user_activity_log
    UNION ALL BY NAME
    SELECT *, 'c' AS op, 'binlog.000002' AS log_file, id AS log_pos FROM {{ingest_activity}}
)
