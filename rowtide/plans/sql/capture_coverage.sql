-- Each logged table with its traffic, and its topic if it is captured.
SELECT db_name, table_name, topic IS NOT NULL AS captured, topic,
    count(*) AS n_changes, count(DISTINCT id) AS n_ids
FROM (SELECT DISTINCT * FROM row_changes)
LEFT JOIN (
    SELECT DISTINCT db_name, table_name, 'shop.' || db_name || '.' || table_name AS topic
    FROM {{filter_captured}}
) USING (db_name, table_name)
GROUP BY ALL
