SELECT base, via, quote, day,
       last(asset_price ORDER BY rate_ts, asset_ts) / first(asset_price ORDER BY rate_ts, asset_ts) AS asset_ratio,
       last(rate_price ORDER BY rate_ts, asset_ts) / first(rate_price ORDER BY rate_ts, asset_ts) AS rate_ratio,
       last(converted_price ORDER BY rate_ts, asset_ts) / first(converted_price ORDER BY rate_ts, asset_ts) AS total_ratio
FROM positive_pairs GROUP BY ALL
