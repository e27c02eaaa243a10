-- The log with the export's valid lines added under new ids.
SELECT * FROM user_activity_log
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) FROM user_activity_log) + row_number() OVER (ORDER BY line_no)
        AS id,
    user_id, product_id, product_name, product_price, event_type, event_time
FROM {{conform_rows}} JOIN {{validate_rows}} USING (line_no)
WHERE is_valid
