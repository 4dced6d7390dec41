WITH stored AS (
    SELECT base, quote, ts, price, CASE WHEN isfinite(market_cap) THEN market_cap END AS market_cap
    FROM priced_ticks WHERE feed = 'asset'
)
SELECT base, quote, ts, coalesce(i.price, s.price) AS price,
       CASE WHEN i.price IS NULL THEN s.market_cap ELSE i.market_cap END AS market_cap,
       CASE WHEN s.price IS NULL THEN 'inserted'
            WHEN i.price IS NULL OR (i.price = s.price AND i.market_cap IS NOT DISTINCT FROM s.market_cap) THEN 'kept'
            ELSE 'updated' END AS outcome
FROM stored s FULL JOIN (SELECT * FROM last_records WHERE feed = 'asset') i USING (base, quote, ts)
