SELECT tick_id, base, quote, ts, price, median(price) OVER around AS median_price, price / median_price AS spike_ratio
FROM positive_ticks WHERE feed = 'asset'
WINDOW around AS (PARTITION BY base, quote ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(*) OVER around >= 4 AND spike_ratio NOT BETWEEN 0.8 AND 1.25
