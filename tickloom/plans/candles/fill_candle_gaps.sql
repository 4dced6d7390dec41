WITH candles AS (
    SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, arg_min(price, ts) AS open_price,
           arg_max(price, ts) AS close_price, max(price) AS max_price, min(price) AS min_price, count(*) AS ticks
    FROM priced_ticks WHERE feed = 'asset' GROUP BY ALL
),
grid AS (
    SELECT base, quote, unnest(range(min(window_start), max(window_start), INTERVAL 10 MINUTES)) AS window_start
    FROM candles GROUP BY base, quote
)
SELECT * FROM candles
UNION ALL
SELECT g.base, g.quote, g.window_start, close_price, close_price, close_price, close_price, 0
FROM grid g ASOF JOIN candles c ON c.base = g.base AND c.quote = g.quote AND c.window_start <= g.window_start
WHERE g.window_start - c.window_start BETWEEN INTERVAL 10 MINUTES AND INTERVAL 1440 MINUTES
