-- The changes that do not follow from the previous change of their row.
WITH chained AS (
    SELECT *, lag(op) OVER in_order AS previous_op, lag(after_row) OVER in_order AS a,
        CASE WHEN op = 'r' THEN after_row ELSE before_row END AS b
    FROM {{ordered_changes}}
    WINDOW in_order AS (PARTITION BY db_name, table_name, id ORDER BY log_order)
)
SELECT db_name, table_name, id, op, log_file, log_pos, log_row, previous_op,
    CASE WHEN previous_op = 'd' AND op <> 'c' THEN 'missing_insert'
        WHEN previous_op <> 'd' AND op = 'c' THEN 'missing_delete'
        WHEN op <> 'c' AND
            (b.user_id, b.product_id, b.product_name, b.product_price, b.event_type, b.event_time)
            IS DISTINCT FROM
            (a.user_id, a.product_id, a.product_name, a.product_price, a.event_type, a.event_time)
        THEN 'missing_update' END AS problem
FROM chained
WHERE previous_op IS NOT NULL AND problem IS NOT NULL
