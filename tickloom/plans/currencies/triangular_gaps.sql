WITH closes AS (
    SELECT base, quote, date_trunc('minute', ts) AS minute_start, arg_max(price, ts) AS price
    FROM positive_ticks WHERE feed = 'rate' AND base <> quote GROUP BY ALL
)
SELECT d.base, a.quote AS via, d.quote, d.minute_start, d.price AS direct_price, a.price * b.price AS implied_price,
       d.price / (a.price * b.price) AS gap_ratio
FROM closes d
JOIN closes a ON a.minute_start = d.minute_start AND a.base = d.base
JOIN closes b ON b.minute_start = d.minute_start AND b.base = a.quote AND b.quote = d.quote
WHERE gap_ratio NOT BETWEEN 0.995 AND 1.005
