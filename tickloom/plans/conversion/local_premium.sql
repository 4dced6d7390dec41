WITH world AS (
    SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, rate_ts) AS window_start, avg(converted_price) AS world_price
    FROM positive_pairs GROUP BY ALL
),
exchange AS (
    SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, avg(price) AS local_price
    FROM positive_ticks WHERE feed = 'rate' GROUP BY ALL
)
SELECT *, local_price / world_price AS premium_ratio FROM world JOIN exchange USING (base, quote, window_start)
