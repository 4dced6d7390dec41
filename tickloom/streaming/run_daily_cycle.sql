WITH arrivals AS (
    SELECT feed, record_id, (received_at - INTERVAL 15 MINUTES)::DATE + INTERVAL 1455 MINUTES AS run_at FROM decoded_records
)
SELECT runs.run_at, rate_ts::DATE AS day, base, count(*) AS pairs, min(rate_ts) AS first_ts, max(rate_ts) AS last_ts,
       sum(converted_price) AS price_sum
FROM record_pairs
JOIN arrivals a ON a.feed = 'asset' AND a.record_id = asset_record_id
JOIN arrivals r ON r.feed = 'rate' AND r.record_id = rate_record_id
JOIN (SELECT DISTINCT run_at FROM arrivals) runs ON runs.run_at >= greatest(a.run_at, r.run_at)
GROUP BY ALL
