-- Each asset tick's last delivery with a positive price and a positive market cap.
SELECT * FROM identified WHERE isfinite(price) AND price > 0 AND isfinite(market_cap) AND market_cap > 0
QUALIFY row_number() OVER (PARTITION BY base, quote, ts ORDER BY tick_id DESC) = 1
