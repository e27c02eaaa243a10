-- The rows whose last change is a delete that is not a change of primary key.
WITH last_deletes AS (
    SELECT *, arg_max(changed_at, log_order) FILTER (op = 'c') OVER same_row AS inserted_at
    FROM {{ordered_changes}}
    WINDOW same_row AS (PARTITION BY db_name, table_name, id)
    QUALIFY log_order = max(log_order) OVER same_row AND op = 'd'
)
SELECT db_name, table_name, id, before_row.*, inserted_at, changed_at AS deleted_at
FROM last_deletes AS d
WHERE NOT EXISTS (
    SELECT 1 FROM row_changes AS i
    WHERE i.op = 'c' AND i.id <> d.id AND i.db_name = d.db_name AND i.table_name = d.table_name
        AND i.log_file = d.log_file AND i.log_pos = d.log_pos AND i.log_row = d.log_row
)
