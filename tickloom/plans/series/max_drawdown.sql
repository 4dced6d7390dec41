WITH ticks AS (
    SELECT *, max(price) OVER (PARTITION BY base, quote ORDER BY ts) AS peak FROM positive_ticks WHERE feed = 'asset'
),
troughs AS (SELECT * FROM ticks QUALIFY row_number() OVER (PARTITION BY base, quote ORDER BY price / peak, ts) = 1)
SELECT base, quote, min(t.ts) FILTER (t.price = w.peak) AS peak_ts, w.peak AS peak_price,
       w.ts AS trough_ts, w.price AS trough_price, w.price / w.peak AS trough_ratio,
       min(t.ts) FILTER (t.ts > w.ts AND t.price >= w.peak) AS recovered_ts
FROM troughs w JOIN ticks t USING (base, quote) GROUP BY ALL
