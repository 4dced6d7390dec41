WITH quoted AS (SELECT * FROM capitalised_ticks WHERE quote = 'PEGX'),
closes AS (
    SELECT base, time_bucket(INTERVAL 10 MINUTES, ts) AS window_start, arg_max(price, ts) AS price
    FROM quoted WHERE base IN (SELECT base FROM quoted GROUP BY base ORDER BY arg_max(market_cap, ts) DESC, base LIMIT 100)
    GROUP BY ALL
),
moves AS (
    SELECT c.base, c.window_start, ln(c.price / p.price) AS r
    FROM closes c JOIN closes p ON p.base = c.base AND p.window_start = c.window_start - INTERVAL 10 MINUTES
)
SELECT a.base AS base_a, b.base AS base_b, count(*) AS common_windows,
       CASE WHEN count(DISTINCT a.r) > 1 AND count(DISTINCT b.r) > 1 THEN corr(a.r, b.r) END AS correlation
FROM moves a JOIN moves b ON a.window_start = b.window_start AND a.base < b.base
GROUP BY a.base, b.base HAVING common_windows >= 10
