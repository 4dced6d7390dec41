-- Pairs of ticks with positive prices.
SELECT a.tick_id AS asset_tick_id, a.base, a.quote AS via, r.quote,
       a.price AS asset_price, r.price AS rate_price, a.price * r.price AS converted_price,
       a.ts AS asset_ts, r.ts AS rate_ts, r.ts::DATE AS day
FROM positive_ticks a JOIN positive_ticks r
  ON r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
WHERE a.feed = 'asset' AND r.feed = 'rate'
