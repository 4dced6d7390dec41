WITH pairs AS (
    SELECT a.base, r.quote, a.tick_id, a.ts AS asset_ts, r.ts AS rate_ts, a.price * r.price AS price,
           time_bucket(INTERVAL 10 MINUTES, r.ts) AS window_start
    FROM despiked_ticks a JOIN despiked_ticks r
      ON r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
    WHERE a.feed = 'asset' AND r.feed = 'rate'
)
SELECT base, quote, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       first(price ORDER BY rate_ts, asset_ts, tick_id) AS open_price,
       last(price ORDER BY rate_ts, asset_ts, tick_id) AS close_price,
       max(price) AS max_price, min(price) AS min_price, avg(price) AS avg_price, window_start::DATE AS day
FROM pairs GROUP BY base, quote, window_start
