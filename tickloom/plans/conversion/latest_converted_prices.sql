SELECT base, quote, via, asset_ts, rate_ts, converted_price
FROM priced_pairs
QUALIFY row_number() OVER (PARTITION BY base, quote ORDER BY rate_ts DESC, asset_ts DESC, asset_tick_id DESC) = 1
