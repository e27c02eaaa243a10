-- The last valid change of each topic and id.
SELECT *, count(*) OVER (PARTITION BY topic, id) - 1 AS n_superseded
FROM {{deliveries}}
QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY delivery_order DESC) = 1
