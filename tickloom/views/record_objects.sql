-- Both topics, with each value that is one JSON object in UTF-8.
SELECT * EXCLUDE (text), CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
FROM (
    SELECT feed, record_id, msg_key, msg_value, timezone('UTC', received_at) AS received_at, try(decode(msg_value)) AS text
    FROM (SELECT 'asset' AS feed, * FROM asset_records UNION ALL SELECT 'rate', * FROM rate_records)
)
