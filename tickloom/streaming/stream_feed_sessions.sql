WITH pauses AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY base, quote ORDER BY ts) + INTERVAL 5 MINUTES AS after_pause
    FROM record_ticks WHERE feed = 'rate' AND timely
)
SELECT base, quote, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS deliveries
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY base, quote ORDER BY ts) AS session_no FROM pauses)
GROUP BY base, quote, session_no
