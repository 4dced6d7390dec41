WITH newest AS (
    SELECT * FROM record_ticks WHERE ts <= received_at
    QUALIFY row_number() OVER (PARTITION BY feed, base, quote ORDER BY ts DESC, record_id DESC) = 1
)
SELECT a.base, a.quote, a.ts, a.price, r.ts AS rate_ts, r.price AS rate_price, a.price * r.price AS home_price
FROM newest a LEFT JOIN newest r ON r.feed = 'rate' AND r.base = a.quote AND r.quote = 'LCU'
WHERE a.feed = 'asset'
