WITH closes AS (
    SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, rate_ts) AS ts,
           last(converted_price ORDER BY rate_ts, asset_ts, asset_tick_id) AS price
    FROM positive_pairs GROUP BY ALL
),
orders AS (
    SELECT base, quote, lead(ts) OVER series AS fill_ts, lead(price) OVER series AS fill_price,
           CASE WHEN price > max(price) OVER recent THEN 'buy' WHEN price < min(price) OVER recent THEN 'sell' END AS side
    FROM closes
    WINDOW series AS (PARTITION BY base, quote ORDER BY ts), recent AS (series ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER recent = 10 AND side IS NOT NULL AND fill_ts IS NOT NULL
),
trades AS (
    SELECT b.base, b.quote, min(b.fill_ts) AS entry_ts, arg_min(b.fill_price, b.fill_ts) AS entry_price,
           s.fill_ts AS exit_ts, s.fill_price AS exit_price
    FROM (FROM orders WHERE side = 'buy') b
    ASOF LEFT JOIN (FROM orders WHERE side = 'sell') s ON s.base = b.base AND s.quote = b.quote AND b.fill_ts < s.fill_ts
    GROUP BY ALL
)
SELECT *, 0.998 * exit_price / entry_price AS net_ratio,
       CASE WHEN exit_ts IS NOT NULL THEN product(net_ratio) OVER (PARTITION BY base, quote ORDER BY entry_ts) END
           AS equity_ratio
FROM trades
