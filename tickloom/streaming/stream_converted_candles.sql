WITH pairs AS (
    SELECT a.base, r.quote, a.ts AS asset_ts, r.ts AS rate_ts, a.price * r.price AS price
    FROM timely_prices a JOIN timely_prices r
      ON r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
    WHERE a.feed = 'asset' AND r.feed = 'rate'
)
SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, rate_ts) AS window_start,
       first(price ORDER BY rate_ts, asset_ts, price) AS open_price, last(price ORDER BY rate_ts, asset_ts, price) AS close_price,
       max(price) AS max_price, min(price) AS min_price, avg(price) AS avg_price
FROM pairs GROUP BY ALL
