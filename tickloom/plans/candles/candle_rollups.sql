SELECT width_minutes, base, quote, time_bucket(to_minutes(width_minutes), rate_ts) AS window_start,
       first(converted_price ORDER BY rate_ts, asset_ts, asset_tick_id) AS open_price,
       last(converted_price ORDER BY rate_ts, asset_ts, asset_tick_id) AS close_price,
       max(converted_price) AS max_price, min(converted_price) AS min_price, avg(converted_price) AS avg_price,
       count(*) AS pairs
FROM (SELECT *, unnest([10, 60, 240, 1440]) AS width_minutes FROM priced_pairs) GROUP BY ALL
