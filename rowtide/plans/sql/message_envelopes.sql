-- The distinct messages about rows, each with its envelope, or null if the value is not JSON.
SELECT * EXCLUDE (parsed), coalesce(parsed -> '$.payload', parsed) AS envelope
FROM (
    SELECT *, TRY_CAST(msg_value AS JSON) AS parsed
    FROM (SELECT DISTINCT * FROM change_messages WHERE starts_with(topic, 'shop.'))
)
