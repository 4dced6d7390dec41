SELECT asset_tick_id, rate_tick_id, base AS asset_base, via AS asset_quote, asset_price, asset_ts,
       quote AS rate_quote, rate_price, rate_ts, converted_price, day
FROM priced_pairs
