WITH compared AS (
    SELECT *, coalesce(base <> '' AND quote <> '', false) AS named,
           named AND ts IS NOT NULL AND row_number() OVER copies > 1 AS is_repeat,
           price IS DISTINCT FROM lag(price) OVER copies AS differs
    FROM deliveries WINDOW copies AS (PARTITION BY feed, base, quote, ts ORDER BY tick_id)
)
SELECT feed, received_at::DATE AS day, count(*) AS deliveries,
       count(*) FILTER (NOT named) AS bad_name, count(*) FILTER (ts IS NULL) AS no_time,
       count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) AS bad_price,
       count(*) FILTER (received_at >= ts + INTERVAL 10 MINUTES) AS late, count(*) FILTER (received_at < ts) AS early,
       count(*) FILTER (is_repeat) AS repeats, count(*) FILTER (is_repeat AND differs) AS corrections
FROM compared GROUP BY ALL
