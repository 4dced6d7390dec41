WITH answers AS (
    SELECT 'asset' AS feed, * FROM listing_responses UNION SELECT 'rate', * FROM market_responses
),
timed AS (
    SELECT *, timezone('UTC', min(fetched_at) OVER poll) AS started_at, count(*) OVER poll AS tries,
           timezone('UTC', min(fetched_at) FILTER (http_status = 200) OVER poll) AS answered_at,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
    FROM answers WINDOW poll AS (PARTITION BY feed, poll_id)
)
SELECT feed, date_trunc('hour', started_at) AS hour_start, count(DISTINCT poll_id) AS polls, count(*) AS responses,
       count(DISTINCT poll_id) FILTER (tries > 1) AS retried_polls,
       count(DISTINCT poll_id) FILTER (answered_at IS NULL) AS lost_polls,
       count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (http_status IS NULL) AS unanswered,
       count(*) FILTER (http_status = 200 AND NOT readable) AS unreadable,
       max(epoch_us(answered_at) - epoch_us(started_at)) / 1e6 AS longest_wait_seconds
FROM timed GROUP BY ALL
