-- Both archives, with times in UTC.
SELECT feed, tick_id, base, quote, price, market_cap,
       timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at
FROM (SELECT 'asset' AS feed, * FROM asset_ticks UNION ALL BY NAME SELECT 'rate' AS feed, * FROM rate_ticks)
