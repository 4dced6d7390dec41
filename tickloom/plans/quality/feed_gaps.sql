WITH gaps AS (
    SELECT feed, base, quote, lag(ts) OVER (PARTITION BY feed, base, quote ORDER BY ts) AS gap_start, ts AS gap_end
    FROM identified QUALIFY gap_end > gap_start + INTERVAL 10 MINUTES
),
minutes AS (SELECT DISTINCT feed, date_trunc('minute', ts) AS minute_start FROM identified)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
       (SELECT count(*) FROM minutes m
        WHERE m.feed = g.feed AND minute_start > gap_start AND minute_start < date_trunc('minute', gap_end)) AS active_minutes
FROM gaps g
