SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       first(price ORDER BY ts, price) AS open_price, last(price ORDER BY ts, price) AS close_price,
       max(price) AS max_price, min(price) AS min_price, avg(price) AS avg_price, count(*) AS ticks
FROM timely_prices
WHERE feed = 'asset' AND window_end <= (SELECT max(ts) - INTERVAL 10 MINUTES FROM timely_prices WHERE feed = 'asset')
GROUP BY base, quote, window_start
