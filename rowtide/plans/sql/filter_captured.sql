-- The logged changes that pass the shop's include lists.
SELECT * FROM row_changes
WHERE regexp_full_match(db_name, 'shop', 'i')
    AND regexp_full_match(table_name, 'user_activity_log(_[0-9]+)?', 'i')
