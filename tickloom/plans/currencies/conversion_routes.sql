WITH RECURSIVE links AS (
    SELECT ts::DATE AS day, base, quote, arg_max(price, ts) AS price FROM positive_ticks WHERE feed = 'rate' GROUP BY ALL
),
steps AS (
    SELECT day, base AS currency, quote AS next_currency, price AS rate, false AS inverted FROM links
    UNION ALL
    SELECT day, quote, base, 1 / price, true FROM links
),
routes (day, currency, hops, next_currency, home_value) USING KEY (day, currency) AS (
    SELECT DISTINCT day, currency, 0, NULL::VARCHAR, 1::DOUBLE FROM steps WHERE currency = 'LCU'
    UNION ALL
    SELECT s.day, s.currency, min(r.hops) + 1, min(s.next_currency), first(rate * home_value ORDER BY s.next_currency, inverted)
    FROM routes r JOIN steps s ON s.day = r.day AND s.next_currency = r.currency
    ANTI JOIN recurring.routes known ON known.day = s.day AND known.currency = s.currency
    GROUP BY s.day, s.currency
)
SELECT * FROM (SELECT DISTINCT day, currency FROM steps) LEFT JOIN routes USING (day, currency)
