-- The current rows of every logged table.
SELECT db_name, table_name, id, after_row.*
FROM {{ordered_changes}}
QUALIFY row_number() OVER (PARTITION BY db_name, table_name, id ORDER BY log_order DESC) = 1
    AND op <> 'd'
