WITH runs AS (
    SELECT *, received_at >= CASE feed WHEN 'asset' THEN TIMESTAMP '2024-03-03 00:05:00' ELSE TIMESTAMP '2024-03-03' END AS resumed
    FROM record_ticks
),
watermark AS (
    SELECT min(newest) - INTERVAL 10 MINUTES AS threshold
    FROM (SELECT max(ts) AS newest FROM runs WHERE NOT resumed GROUP BY feed) HAVING count(*) = 2
),
kept AS (SELECT * FROM runs WHERE (resumed AND ts <= (SELECT threshold FROM watermark)) IS NOT TRUE)
SELECT p.*, a.resumed <> r.resumed AS spans_stop
FROM record_pairs p
JOIN kept a ON a.feed = 'asset' AND a.record_id = asset_record_id
JOIN kept r ON r.feed = 'rate' AND r.record_id = rate_record_id
