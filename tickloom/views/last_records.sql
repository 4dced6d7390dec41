-- Each tick's last record.
SELECT * FROM record_ticks QUALIFY row_number() OVER (PARTITION BY feed, base, quote, ts ORDER BY record_id DESC) = 1
