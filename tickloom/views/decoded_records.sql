-- Both topics, with null for each field that is absent or unreadable.
SELECT * EXCLUDE (object), object IS NOT NULL AS is_object,
       CASE WHEN json_type(object, '$.symbol') = 'VARCHAR' THEN object ->> '$.symbol' END AS symbol,
       CASE WHEN json_type(object, '$.base') = 'VARCHAR' THEN object ->> '$.base' END AS base,
       CASE WHEN json_type(object, '$.quote') = 'VARCHAR' THEN object ->> '$.quote' END AS quote,
       try_cast((object -> '$.price')::VARCHAR AS DOUBLE) AS price,
       CASE WHEN feed = 'asset' THEN try_cast((object -> '$.market_cap')::VARCHAR AS DOUBLE) END AS market_cap,
       timezone('UTC', try_cast(regexp_extract(
           object ->> '$.last_updated', '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$'
       ) AS TIMESTAMPTZ)) AS ts
FROM record_objects
