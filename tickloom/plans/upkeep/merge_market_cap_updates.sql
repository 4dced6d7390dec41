WITH old_ticks AS (
    SELECT * FROM identified WHERE isfinite(price) AND received_at < TIMESTAMP '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY feed, base, quote, ts ORDER BY tick_id DESC) = 1
),
old_totals AS (
    SELECT ts, quote, sum(market_cap) FILTER (isfinite(market_cap)) AS total, list(tick_id ORDER BY tick_id) AS tick_ids
    FROM old_ticks a SEMI JOIN old_ticks r
      ON r.feed = 'rate' AND r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
    WHERE a.feed = 'asset' GROUP BY ts, quote
)
SELECT ts, quote, o.total AS old_total, n.total_market_cap AS new_total,
       coalesce(len(o.tick_ids), 0) AS old_assets, n.assets AS new_assets
FROM market_cap_totals n FULL JOIN old_totals o USING (ts, quote)
WHERE n.tick_ids IS DISTINCT FROM o.tick_ids
