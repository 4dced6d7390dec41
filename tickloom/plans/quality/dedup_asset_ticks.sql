SELECT base, quote, ts, tick_id, price, market_cap, count(*) OVER copies AS deliveries,
       count(DISTINCT price) OVER copies AS distinct_prices, min(received_at) OVER copies AS first_received_at
FROM identified WHERE feed = 'asset' AND isfinite(price)
WINDOW copies AS (PARTITION BY base, quote, ts)
QUALIFY tick_id = max(tick_id) OVER copies
