SELECT a.record_id AS asset_record_id, r.record_id AS rate_record_id,
       a.base AS asset_base, a.quote AS asset_quote, a.price AS asset_price, a.market_cap AS asset_market_cap, a.ts AS asset_ts,
       r.base AS rate_base, r.quote AS rate_quote, r.price AS rate_price, r.ts AS rate_ts,
       a.price * r.price AS converted_price, r.ts::DATE AS day
FROM decoded_records a JOIN decoded_records r
  ON r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
WHERE a.feed = 'asset' AND r.feed = 'rate' AND a.base <> '' AND a.quote <> '' AND r.quote <> ''
