-- The messages that have a value, typed, with the reason for rejecting those that are invalid.
WITH parts AS MATERIALIZED (
    SELECT *, envelope ->> '$.op' AS op, envelope -> '$.source' AS origin,
        if(op = 'd', (envelope -> '$.before'), (envelope -> '$.after')) AS image
    FROM {{message_envelopes}}
    WHERE msg_value IS NOT NULL
), typed AS MATERIALIZED (
    SELECT *,
        if(json_type(origin, '$.file') = 'VARCHAR', origin ->> '$.file', NULL) AS log_file,
        TRY_CAST(regexp_extract(json_extract(origin, '$.pos'), '^-?\d+$') AS BIGINT) AS log_pos,
        TRY_CAST(regexp_extract(json_extract(origin, '$.row'), '^-?\d+$') AS INT) AS log_row,
        TRY_CAST(regexp_extract(json_extract(origin, '$.ts_ms'), '^-?\d+$') AS BIGINT) AS change_ms,
        TRY_CAST(regexp_extract(json_extract(image, '$.id'), '^-?\d+$') AS BIGINT) AS id,
        TRY_CAST(regexp_extract(json_extract(image, '$.user_id'), '^-?\d+$') AS BIGINT) AS user_id,
        TRY_CAST(regexp_extract(json_extract(image, '$.product_id'), '^-?\d+$') AS BIGINT)
            AS product_id,
        if(json_type(image, '$.product_name') = 'VARCHAR', image ->> '$.product_name', NULL)
            AS product_name,
        TRY_CAST(regexp_extract(json_extract(image, '$.product_price'), '^-?\d.*') AS FLOAT)
            AS product_price,
        if(json_type(image, '$.event_type') = 'VARCHAR', image ->> '$.event_type', NULL)
            AS event_type,
        TRY_CAST(regexp_extract(json_extract(image, '$.timestamp'), '^-?\d+$') AS BIGINT)
            AS event_ms
    FROM parts
)
SELECT *,
    CASE WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN (op IN ('r', 'c', 'u', 'd')) IS NOT TRUE THEN 'bad_op'
        WHEN (regexp_matches(log_file, '[0-9]$') AND log_pos IS NOT NULL AND log_row IS NOT NULL
            AND change_ms BETWEEN -62135596800000 AND 253402300799999) IS NOT TRUE THEN 'bad_source'
        WHEN (id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
            AND product_name IS NOT NULL AND isfinite(product_price) AND event_type IS NOT NULL
            AND event_ms BETWEEN -62135596800000 AND 253402300799999) IS NOT TRUE THEN 'bad_image'
    END AS reason
FROM typed
