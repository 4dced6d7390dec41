WITH ticks AS (SELECT *, (received_at - INTERVAL 15 MINUTES)::DATE + INTERVAL 1455 MINUTES AS run_at FROM record_ticks),
newest AS (
    SELECT r.run_at, t.feed, max(t.ts) AS ts
    FROM (SELECT DISTINCT run_at FROM ticks) r JOIN ticks t ON t.run_at < r.run_at GROUP BY ALL
),
thresholds AS (SELECT run_at, min(ts) - INTERVAL 10 MINUTES AS threshold_ts FROM newest GROUP BY run_at HAVING count(*) = 2)
SELECT feed, record_id, base, quote, ts, run_at, threshold_ts FROM ticks JOIN thresholds USING (run_at) WHERE ts <= threshold_ts
