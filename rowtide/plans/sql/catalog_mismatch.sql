-- The products whose logged names or prices differ from the catalog's.
SELECT a.product_id, c.product_id IS NOT NULL AS listed, count(*) AS n_rows,
    count(*) FILTER (a.product_name IS DISTINCT FROM c.product_name) AS n_other_name,
    count(*) FILTER (a.product_price IS DISTINCT FROM TRY_CAST(c.product_price AS FLOAT))
        AS n_other_price
FROM user_activity_log AS a LEFT JOIN product_catalog AS c ON a.product_id = c.product_id
GROUP BY ALL
HAVING n_other_name > 0 OR n_other_price > 0
