WITH ranges AS (
    SELECT base, quote, min(price) AS low, max(price) AS high FROM asset_ticks WHERE isfinite(price) AND price > 0 GROUP BY ALL
)
SELECT record_id, base, quote, ts, price,
       CASE WHEN price > high THEN 'high' ELSE 'low' END AS side, CASE WHEN price > high THEN high ELSE low END AS bound
FROM record_ticks JOIN ranges USING (base, quote)
WHERE feed = 'asset' AND price > 0 AND price NOT BETWEEN low AND high
