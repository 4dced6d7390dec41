-- Pairs of records, repeats included.
SELECT a.record_id AS asset_record_id, r.record_id AS rate_record_id, a.base, r.quote,
       a.ts AS asset_ts, r.ts AS rate_ts, a.price * r.price AS converted_price
FROM record_ticks a JOIN record_ticks r
  ON r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
WHERE a.feed = 'asset' AND r.feed = 'rate'
