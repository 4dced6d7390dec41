WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed, base, quote ORDER BY ts)
              - row_number() OVER (PARTITION BY feed, base, quote, price ORDER BY ts) AS run
    FROM priced_ticks
)
SELECT feed, base, quote, min(ts) AS run_start, max(ts) AS run_end, price, count(*) AS ticks
FROM numbered GROUP BY feed, base, quote, price, run
HAVING ticks >= 3 AND run_end >= run_start + INTERVAL 10 MINUTES
