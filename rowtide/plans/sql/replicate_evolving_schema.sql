-- The activity topic's current rows, with channel where their definition lists it.
WITH versions AS (
    SELECT schema_version, [regexp_extract(log_file, '[0-9]+$')::BIGINT, log_pos] AS starts,
        json_extract_string(TRY_CAST(schema_json AS JSON), '$.columns[*].name') AS listed
    FROM schema_history
    WHERE db_name = 'shop' AND table_name = 'user_activity_log'
)
SELECT id, user_id, product_id, product_name, product_price, event_type, event_time,
    CASE WHEN list_contains(listed, 'channel') AND json_type(image, '$.channel') = 'VARCHAR'
        THEN image ->> '$.channel' END AS channel,
    schema_version
FROM {{last_deliveries}} LEFT JOIN versions ON starts <= place[1:2]
WHERE topic = 'shop.shop.user_activity_log' AND op <> 'd'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY starts DESC, schema_version DESC) = 1
