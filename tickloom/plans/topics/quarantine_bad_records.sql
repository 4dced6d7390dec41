SELECT feed, record_id, received_at,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
            WHEN NOT is_object THEN 'not_json'
            WHEN (symbol <> '' AND base <> '' AND quote <> '') IS NOT TRUE THEN 'bad_name'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN price IS NULL THEN 'bad_price'
            WHEN feed = 'asset' AND market_cap IS NULL THEN 'bad_market_cap' END AS reason,
       octet_length(msg_value) AS value_bytes
FROM decoded_records WHERE reason IS NOT NULL
