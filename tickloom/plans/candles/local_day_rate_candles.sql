WITH days AS (
    SELECT base, quote, (ts + INTERVAL 210 MINUTES)::DATE AS local_day, arg_min(price, ts) AS open_price,
           arg_max(price, ts) AS close_price, max(price) AS max_price, min(price) AS min_price, avg(price) AS avg_price,
           count(*) AS ticks
    FROM positive_ticks WHERE feed = 'rate' GROUP BY ALL
)
SELECT d.*, d.close_price / p.close_price AS change_ratio
FROM days d LEFT JOIN days p ON p.base = d.base AND p.quote = d.quote AND p.local_day = d.local_day - 1
