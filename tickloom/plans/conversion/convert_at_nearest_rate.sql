SELECT asset_tick_id, quote, base, asset_ts, rate_tick_id, rate_ts, converted_price,
       count(*) OVER (PARTITION BY asset_tick_id, quote) AS candidates
FROM priced_pairs
QUALIFY row_number() OVER (PARTITION BY asset_tick_id, quote ORDER BY abs(epoch_us(rate_ts) - epoch_us(asset_ts)), rate_ts) = 1
