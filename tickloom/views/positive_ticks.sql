-- Each tick's last delivery with a positive price.
SELECT * FROM identified WHERE isfinite(price) AND price > 0
QUALIFY row_number() OVER (PARTITION BY feed, base, quote, ts ORDER BY tick_id DESC) = 1
