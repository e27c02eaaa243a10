-- One net change per logged row and day.
WITH days AS (
    SELECT db_name, table_name, id, changed_at::DATE AS change_date, count(*) AS n_changes,
        first(op ORDER BY log_order) <> 'c' AS was_there,
        last(op ORDER BY log_order) <> 'd' AS is_there,
        first(before_row ORDER BY log_order) AS b, last(after_row ORDER BY log_order) AS a
    FROM {{ordered_changes}}
    WHERE op <> 'r'
    GROUP BY ALL
)
SELECT db_name, table_name, id, change_date,
    CASE WHEN NOT was_there THEN 'c' WHEN NOT is_there THEN 'd' ELSE 'u' END AS net_op,
    CASE WHEN was_there THEN b END AS before_row, CASE WHEN is_there THEN a END AS after_row,
    n_changes
FROM days
WHERE was_there <> is_there OR (is_there AND
    (b.user_id, b.product_id, b.product_name, b.product_price, b.event_type, b.event_time)
    IS DISTINCT FROM
    (a.user_id, a.product_id, a.product_name, a.product_price, a.event_type, a.event_time))
