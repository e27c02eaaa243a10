-- Each log row as its id and an image of its other columns.
SELECT id, struct_pack(user_id, product_id, product_name, product_price, event_type, event_time)
    AS image
FROM user_activity_log
