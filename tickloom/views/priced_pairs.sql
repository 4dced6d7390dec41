-- Priced asset ticks with the rates less than 30 seconds earlier or at most 30 seconds later.
SELECT a.tick_id AS asset_tick_id, r.tick_id AS rate_tick_id, a.base, a.quote AS via, r.quote,
       a.price AS asset_price, r.price AS rate_price, a.price * r.price AS converted_price, a.market_cap,
       a.ts AS asset_ts, r.ts AS rate_ts, r.ts::DATE AS day, greatest(a.received_at, r.received_at) AS received_at
FROM priced_ticks a JOIN priced_ticks r
  ON r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
WHERE a.feed = 'asset' AND r.feed = 'rate'
