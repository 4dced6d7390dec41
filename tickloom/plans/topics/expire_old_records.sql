SELECT feed, record_id, received_at, max(received_at) OVER (PARTITION BY feed) - INTERVAL 48 HOURS AS cutoff
FROM record_objects QUALIFY received_at >= cutoff
