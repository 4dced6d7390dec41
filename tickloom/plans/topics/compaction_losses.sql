WITH newest AS (
    SELECT * FROM asset_records QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY record_id DESC) = 1
)
SELECT t.record_id, base, quote, ts, price,
       CASE WHEN own.msg_key IS NULL THEN 'no_key' WHEN n.msg_value IS NULL THEN 'deleted' ELSE 'replaced' END AS cause
FROM last_records t
JOIN asset_records own ON t.feed = 'asset' AND own.record_id = t.record_id
LEFT JOIN newest n ON n.msg_key = own.msg_key
WHERE n.record_id IS DISTINCT FROM t.record_id
