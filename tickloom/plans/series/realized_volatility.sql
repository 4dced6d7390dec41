WITH moves AS (
    SELECT c.base, c.quote, c.window_start::DATE AS day, ln(c.close_price / p.close_price) AS log_return
    FROM window_closes c JOIN window_closes p
      ON p.base = c.base AND p.quote = c.quote AND p.window_start = c.window_start - INTERVAL 10 MINUTES
)
SELECT base, quote, day, count(*) AS return_count, sqrt(sum(log_return * log_return)) AS volatility,
       min(log_return) AS worst_return, max(log_return) AS best_return
FROM moves GROUP BY ALL
