SELECT record_id, base, quote, ts, price
FROM record_ticks a ANTI JOIN (SELECT * FROM timely_prices WHERE feed = 'rate') r
  ON r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
WHERE a.feed = 'asset' AND a.timely
