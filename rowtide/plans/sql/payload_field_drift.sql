-- The members and JSON kinds in each topic's after images.
WITH members AS (
    SELECT topic, appended_at, member.key AS field_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_kind
    FROM {{message_envelopes}}, json_each(json_extract(envelope, '$.after')) AS member
    WHERE json_type(envelope, '$.after') = 'OBJECT'
    QUALIFY row_number() OVER (
        PARTITION BY topic, partition_no, msg_offset, member.key ORDER BY member.id DESC
    ) = 1
)
SELECT topic, field_name, json_kind, count(*) AS n_messages,
    min(appended_at) AS first_seen, max(appended_at) AS last_seen
FROM members
GROUP BY ALL
