WITH accepted AS (
    SELECT * FROM record_ticks WHERE feed = 'rate' AND price > 0 AND ts <= received_at
    QUALIFY (ts <= max(ts) OVER (
        PARTITION BY base, quote ORDER BY received_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT record_id, base, quote, ts, price, lag(ts) OVER along AS previous_ts, lag(price) OVER along AS previous_price,
       price / previous_price AS change_ratio
FROM accepted WINDOW along AS (PARTITION BY base, quote ORDER BY ts)
QUALIFY change_ratio NOT BETWEEN 0.99 AND 1.01
