WITH fields AS (
    SELECT feed, record_id, received_at, unnest(json_keys(object)) AS field_name,
           generate_subscripts(json_keys(object), 1) AS place, unnest(json_type(object, '$.*')) AS kind
    FROM record_objects
),
typed AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type
    FROM fields QUALIFY place = max(place) OVER (PARTITION BY feed, record_id, field_name)
)
SELECT feed, field_name, json_type, count(*) AS records, min(received_at) AS first_seen, max(received_at) AS last_seen,
       (json_type = 'string' AND field_name IN ('symbol', 'base', 'quote', 'last_updated'))
       OR (json_type = 'number' AND (field_name = 'price' OR (field_name = 'market_cap' AND feed = 'asset'))) AS declared
FROM typed GROUP BY feed, field_name, json_type
