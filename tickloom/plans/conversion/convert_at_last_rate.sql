SELECT a.tick_id, a.base, a.quote, a.ts, a.price, r.ts AS rate_ts, r.price AS rate_price,
       (epoch_us(a.ts) - epoch_us(r.ts)) / 1e6 AS rate_age_seconds, a.price * r.price AS converted_price
FROM (SELECT * FROM priced_ticks WHERE feed = 'asset') a
ASOF LEFT JOIN (SELECT * FROM priced_ticks WHERE feed = 'rate' AND quote = 'LCU') r ON r.base = a.quote AND r.ts <= a.ts
