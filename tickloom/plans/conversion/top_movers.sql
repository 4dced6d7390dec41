WITH moves AS (
    SELECT day, quote, base,
           last(converted_price ORDER BY rate_ts, asset_ts, asset_tick_id)
           / first(converted_price ORDER BY rate_ts, asset_ts, asset_tick_id) AS change_ratio
    FROM positive_pairs GROUP BY ALL
)
SELECT day, quote, 'gainer' AS side, row_number() OVER (PARTITION BY day, quote ORDER BY change_ratio DESC, base)::INT AS place,
       base, change_ratio
FROM moves WHERE change_ratio > 1 QUALIFY place <= 10
UNION ALL
SELECT day, quote, 'loser', row_number() OVER (PARTITION BY day, quote ORDER BY change_ratio, base)::INT AS place,
       base, change_ratio
FROM moves WHERE change_ratio < 1 QUALIFY place <= 10
