WITH pairs AS (
    SELECT * FROM record_pairs
    WHERE asset_record_id IN (SELECT record_id FROM last_records WHERE feed = 'asset')
      AND rate_record_id IN (SELECT record_id FROM last_records WHERE feed = 'rate')
)
SELECT 'candle' AS kind, time_bucket(INTERVAL 10 MINUTES, rate_ts) AS ts, base, quote,
       first(converted_price ORDER BY rate_ts, asset_ts, asset_record_id) AS open_price,
       last(converted_price ORDER BY rate_ts, asset_ts, asset_record_id) AS close_price,
       max(converted_price) AS max_price, min(converted_price) AS min_price, avg(converted_price) AS avg_price
FROM pairs GROUP BY ALL
UNION ALL BY NAME
SELECT 'market_cap' AS kind, ts, '*' AS base, quote, sum(market_cap) AS total_market_cap
FROM last_records WHERE feed = 'asset' AND record_id IN (SELECT asset_record_id FROM pairs) GROUP BY ts, quote
