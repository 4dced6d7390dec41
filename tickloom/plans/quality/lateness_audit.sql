WITH lags AS (
    SELECT feed, received_at::DATE AS day, tick_id = min(tick_id) OVER (PARTITION BY feed, base, quote, ts) AS is_first,
           max(ts) OVER (PARTITION BY feed ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts AS behind
    FROM identified WHERE ts <= received_at
)
SELECT feed, day, allowed_minutes, count(*) AS deliveries,
       count(*) FILTER (behind > to_minutes(allowed_minutes)) AS dropped,
       count(*) FILTER (behind > to_minutes(allowed_minutes) AND is_first) AS dropped_firsts
FROM (SELECT *, unnest([1, 5, 10, 30, 60]) AS allowed_minutes FROM lags) GROUP BY ALL
