WITH ticks AS (
    SELECT tick_id, base, quote, ts, price, max(price) OVER past_day AS high_24h, min(price) OVER past_day AS low_24h
    FROM positive_ticks WHERE feed = 'asset'
    WINDOW past_day AS (PARTITION BY base, quote ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)
)
SELECT t.*,
       CASE WHEN h.ts >= t.ts - INTERVAL 70 MINUTES THEN t.price / h.price END AS ratio_1h,
       CASE WHEN d.ts >= t.ts - INTERVAL 1450 MINUTES THEN t.price / d.price END AS ratio_24h
FROM ticks t
ASOF LEFT JOIN ticks h ON h.base = t.base AND h.quote = t.quote AND h.ts <= t.ts - INTERVAL 1 HOUR
ASOF LEFT JOIN ticks d ON d.base = t.base AND d.quote = t.quote AND d.ts <= t.ts - INTERVAL 24 HOURS
