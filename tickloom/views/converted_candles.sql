-- The archive's 10-minute candles in local currency.
SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, rate_ts) AS window_start,
       first(converted_price ORDER BY rate_ts, asset_ts, asset_tick_id) AS open_price,
       last(converted_price ORDER BY rate_ts, asset_ts, asset_tick_id) AS close_price,
       max(converted_price) AS max_price, min(converted_price) AS min_price, avg(converted_price) AS avg_price, day
FROM priced_pairs GROUP BY ALL
