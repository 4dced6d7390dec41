SELECT p.*, rate_ts::DATE AS day, CASE WHEN r.timely THEN 'asset' WHEN a.timely THEN 'rate' ELSE 'both' END AS cause
FROM record_pairs p
JOIN record_ticks a ON a.feed = 'asset' AND a.record_id = asset_record_id
JOIN record_ticks r ON r.feed = 'rate' AND r.record_id = rate_record_id
WHERE NOT (a.timely AND r.timely)
