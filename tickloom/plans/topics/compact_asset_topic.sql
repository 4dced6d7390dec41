SELECT record_id, timezone('UTC', received_at) AS received_at, octet_length(msg_value) AS value_bytes,
       count(*) OVER same_key - 1 AS superseded
FROM asset_records WHERE msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY msg_key)
QUALIFY record_id = max(record_id) OVER same_key AND msg_value IS NOT NULL
