WITH stands AS (
    SELECT *, least(lead(ts) OVER (PARTITION BY base, quote ORDER BY ts), ts + INTERVAL 10 MINUTES) AS ends
    FROM priced_ticks WHERE feed = 'asset'
),
shares AS (
    SELECT *, epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, hour_start)) AS stood
    FROM (SELECT *, date_trunc('hour', ts) + to_hours(unnest([0, 1])) AS hour_start FROM stands)
)
SELECT base, quote, hour_start, sum(price * stood) / sum(stood) AS weighted_price, sum(stood) / 1e6 AS covered_seconds
FROM shares WHERE stood > 0 GROUP BY ALL
