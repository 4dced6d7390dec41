WITH offers AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTES, ts) + to_minutes(10 * unnest(range(7))) AS mark_ts FROM capitalised_ticks
),
standing AS (
    SELECT * FROM offers WHERE ts <= mark_ts AND mark_ts < ts + INTERVAL 60 MINUTES
    QUALIFY ts = max(ts) OVER (PARTITION BY base, quote, mark_ts)
)
SELECT quote, mark_ts, sum(market_cap) AS total_market_cap, count(*) AS assets,
       count(*) FILTER (mark_ts >= ts + INTERVAL 10 MINUTES) AS stale_assets
FROM standing GROUP BY ALL
