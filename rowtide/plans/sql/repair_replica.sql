-- The changes that turn the merged replica's live rows into the log, except for the ids that the
-- replica has from changes at or after the place where the log was copied.
WITH copied AS (
    SELECT coalesce(arg_max([regexp_extract(log_file, '[0-9]+$')::BIGINT, log_pos], copy_no), [1, 4])
    FROM source_copies
    WHERE db_name = 'shop' AND table_name = 'user_activity_log'
), caught_up AS (
    SELECT id, [regexp_extract(log_file, '[0-9]+$')::BIGINT, log_pos] >= (FROM copied) AS is_newer,
        CASE WHEN op <> 'd' THEN
            struct_pack(user_id, product_id, product_name, product_price, event_type, event_time)
        END AS stale
    FROM {{merge_into_replica}}
)
SELECT id, CASE WHEN stale IS NULL THEN 'c' WHEN image IS NULL THEN 'd' ELSE 'u' END AS op, image.*
FROM caught_up FULL JOIN {{activity_images}} USING (id)
WHERE stale IS DISTINCT FROM image AND is_newer IS NOT TRUE
