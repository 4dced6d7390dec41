SELECT base, quote, window_start, window_start + INTERVAL 30 MINUTES AS window_end,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price, count(*) AS ticks
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTES, ts) - to_minutes(unnest([0, 10, 20])) AS window_start FROM timely_prices)
WHERE feed = 'rate' GROUP BY ALL
