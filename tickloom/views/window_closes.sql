-- The last positive price of each asset series in each 10-minute window.
SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, arg_max(price, ts) AS close_price
FROM positive_ticks WHERE feed = 'asset' GROUP BY ALL
