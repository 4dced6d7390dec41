WITH closes AS (
    SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, arg_max(price, ts) AS close_price
    FROM priced_ticks WHERE feed = 'asset' GROUP BY ALL
)
SELECT *, avg(close_price) OVER recent AS mean_price,
       mean_price + 2 * stddev_pop(close_price) OVER recent AS upper_band,
       mean_price - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM closes WINDOW recent AS (PARTITION BY base, quote ORDER BY window_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
