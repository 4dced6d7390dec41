WITH converted AS (
    SELECT a.tick_id, a.base, a.ts, a.market_cap * r.price AS market_cap
    FROM capitalised_ticks a
    ASOF LEFT JOIN (SELECT * FROM positive_ticks WHERE feed = 'rate' AND quote = 'LCU') r
      ON r.base = a.quote AND r.ts <= a.ts
),
offered AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, ts) + to_minutes(unnest(range(0, 70, 10))) AS mark_ts FROM converted
),
standing AS (
    SELECT * FROM offered WHERE mark_ts >= ts AND mark_ts < ts + INTERVAL 60 MINUTES
    QUALIFY row_number() OVER (PARTITION BY base, mark_ts ORDER BY market_cap IS NULL, ts DESC, tick_id DESC) = 1
)
SELECT 'LCU' AS quote, mark_ts, sum(market_cap) AS total_market_cap, count(market_cap) AS assets,
       count(market_cap) FILTER (mark_ts >= ts + INTERVAL 10 MINUTES) AS stale_assets,
       count(*) FILTER (market_cap IS NULL) AS unvalued_assets
FROM standing GROUP BY mark_ts
