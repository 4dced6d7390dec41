SELECT tick_id, ts::DATE AS day, base, quote, price, market_cap, ts
FROM deliveries WHERE feed = 'asset' AND base <> ''
QUALIFY day >= max(day) OVER () - 1
