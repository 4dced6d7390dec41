WITH closes AS (
    SELECT base, date_trunc('minute', ts) AS minute_start, arg_max(price, ts) AS price
    FROM despiked_ticks WHERE feed = 'rate' AND quote = 'LCU' GROUP BY ALL
),
ratios AS (
    SELECT own.base AS coin, minute_start::DATE AS day, own.price / anchor.price AS ratio,
           CASE WHEN count(*) OVER history >= 30 THEN median(own.price / anchor.price) OVER history END AS usual_ratio
    FROM closes own JOIN closes anchor USING (minute_start)
    WHERE anchor.base = 'PEGX' AND own.base <> 'PEGX' AND own.base IN (SELECT quote FROM asset_ticks)
    WINDOW history AS (PARTITION BY own.base)
)
SELECT coin, day, usual_ratio, usual_ratio IS NULL AS too_few_minutes, count(*) AS minutes,
       sum((ratio / usual_ratio NOT BETWEEN 0.995 AND 1.005)::INTEGER)::BIGINT AS minutes_off_peg,
       median(ratio) AS median_ratio, min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios GROUP BY ALL
