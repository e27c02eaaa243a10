-- The distinct logged changes, with their position and log order as comparable lists.
SELECT DISTINCT *,
    [regexp_extract(log_file, '[0-9]+$')::BIGINT, log_pos, log_row] AS place,
    list_append(place, strpos('rcud', op)) AS log_order
FROM row_changes
