WITH averages AS (
    SELECT *, list_reduce(history, lambda mean, x: mean + (x - mean) * 2 / 13) AS fast_average,
           list_reduce(history, lambda mean, x: mean + (x - mean) * 2 / 27) AS slow_average
    FROM (SELECT *, list(close_price) OVER (PARTITION BY base, quote ORDER BY window_start) AS history FROM window_closes)
)
SELECT * EXCLUDE (history), fast_average / slow_average AS trend_ratio,
       list_reduce(list(trend_ratio) OVER (PARTITION BY base, quote ORDER BY window_start),
                   lambda mean, x: mean + (x - mean) * 2 / 10) AS signal_ratio
FROM averages
