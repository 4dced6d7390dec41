WITH joined AS (
    SELECT a.ts, a.quote, a.base, a.market_cap,
           row_number() OVER (PARTITION BY a.ts, a.quote, a.base ORDER BY a.tick_id DESC) AS copy
    FROM identified a JOIN identified r
      ON r.base = a.quote AND r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
    WHERE a.feed = 'asset' AND r.feed = 'rate'
)
SELECT ts, quote, count(*) AS pairs, count(DISTINCT base) AS assets,
       sum(market_cap) FILTER (isfinite(market_cap)) AS delivered_total,
       sum(market_cap) FILTER (isfinite(market_cap) AND copy = 1) AS single_total
FROM joined GROUP BY ALL
