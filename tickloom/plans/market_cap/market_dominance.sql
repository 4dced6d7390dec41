WITH ranked AS (
    SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY day, quote) AS cap_share,
           sum(market_cap) OVER largest_first / sum(market_cap) OVER (PARTITION BY day, quote) AS running_share,
           row_number() OVER largest_first::INT AS place
    FROM (SELECT ts::DATE AS day, quote, base, arg_max(market_cap, ts) AS market_cap FROM capitalised_ticks GROUP BY ALL)
    WINDOW largest_first AS (PARTITION BY day, quote ORDER BY market_cap DESC, base)
)
SELECT r.*, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.base = r.base AND p.quote = r.quote AND p.day = r.day - 1
