-- The listing vendor's entries that have names and a valid time.
WITH answers AS (SELECT DISTINCT * FROM listing_responses WHERE http_status = 200 AND json_valid(body)),
elements AS (
    SELECT response_id, timezone('UTC', fetched_at) AS fetched_at,
           generate_subscripts(body -> '$.data[*]', 1) AS element_no, unnest(body -> '$.data[*]') AS element
    FROM answers
),
entries AS (SELECT *, unnest(json_keys(element, '$.quote')) AS quote, unnest(element -> '$.quote.*') AS entry FROM elements)
SELECT response_id, fetched_at, element_no::INT AS element_no, element ->> '$.symbol' AS base, quote,
       try_cast((entry -> '$.price')::VARCHAR AS DOUBLE) AS price,
       try_cast((entry -> '$.market_cap')::VARCHAR AS DOUBLE) AS market_cap,
       timezone('UTC', try_cast(regexp_extract(
           entry ->> '$.last_updated', '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$'
       ) AS TIMESTAMPTZ)) AS ts
FROM entries WHERE json_type(element, '$.symbol') = 'VARCHAR' AND base <> '' AND quote <> '' AND ts IS NOT NULL
