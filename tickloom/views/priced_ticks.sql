-- Each tick's last delivery with a finite price.
SELECT * FROM identified WHERE isfinite(price)
QUALIFY row_number() OVER (PARTITION BY feed, base, quote, ts ORDER BY tick_id DESC) = 1
