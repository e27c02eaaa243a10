-- Every version of every logged row.
SELECT db_name, table_name, id, count(*) FILTER (op <> 'd') OVER in_order AS version_no, op,
    after_row.*, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
    lead(op) OVER in_order IS NULL AS is_current
FROM {{ordered_changes}}
WINDOW in_order AS (PARTITION BY db_name, table_name, id ORDER BY log_order)
QUALIFY op <> 'd'
