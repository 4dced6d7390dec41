-- The positive ticks that are not far from the median of their neighbours.
SELECT * FROM positive_ticks
WINDOW around AS (PARTITION BY feed, base, quote ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(price) OVER around < 4 OR price / median(price) OVER around BETWEEN 0.8 AND 1.25
