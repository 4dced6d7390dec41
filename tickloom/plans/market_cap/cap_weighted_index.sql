WITH windows AS (
    SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start,
           arg_max(price, ts) AS price, arg_max(market_cap, ts) AS market_cap
    FROM capitalised_ticks GROUP BY ALL
),
steps AS (
    SELECT w.quote, w.window_start, count(*) AS members, weighted_avg(w.price / p.price, p.market_cap) AS step_ratio
    FROM windows w JOIN windows p
      ON p.base = w.base AND p.quote = w.quote AND p.window_start = w.window_start - INTERVAL 10 MINUTES
    WHERE w.price / p.price BETWEEN 0.8 AND 1.25 GROUP BY ALL
)
SELECT *, 1000 * product(step_ratio) OVER (PARTITION BY quote ORDER BY window_start) AS index_level FROM steps
