-- The activity topic's last change of each id; a delete has null fields.
SELECT id,
    if(op = 'd', NULL, COLUMNS('^(user_id|product_(id|name|price)|event_(type|time))$')) AS '\1',
    op, log_file, log_pos, log_row
FROM {{last_deliveries}}
WHERE topic = 'shop.shop.user_activity_log'
