-- The activity log's changes, within the delivered stretch, that were never delivered.
SELECT * EXCLUDE (place, log_order)
FROM {{activity_changes}}
SEMI JOIN (SELECT * FROM {{delivery_audit}} WHERE n_deliveries = 0)
    USING (id, op, log_file, log_pos, log_row)
