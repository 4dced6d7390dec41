WITH matches AS (
    SELECT a.tick_id, a.quote, a.ts::DATE AS day, (epoch_us(r.ts) - epoch_us(a.ts)) / 1e6 AS gap
    FROM priced_ticks a LEFT JOIN (SELECT * FROM priced_ticks WHERE feed = 'rate') r
      ON r.base = a.quote AND r.ts > a.ts - INTERVAL 120 SECONDS AND r.ts <= a.ts + INTERVAL 120 SECONDS
    WHERE a.feed = 'asset'
),
compared AS (
    SELECT *, gap > -tolerance_seconds AND gap <= tolerance_seconds AS is_near
    FROM (SELECT *, unnest([5, 15, 30, 60, 120]) AS tolerance_seconds FROM matches)
)
SELECT quote, day, tolerance_seconds, count(DISTINCT tick_id) AS ticks,
       count(DISTINCT tick_id) FILTER (is_near) AS paired, count(*) FILTER (is_near) AS pairs
FROM compared GROUP BY ALL
