WITH setters AS (
    SELECT base, quote, time_bucket(INTERVAL 10 MINUTES, rate_ts) AS window_start,
           first(pair ORDER BY rate_ts, asset_ts, asset_tick_id) AS opening,
           last(pair ORDER BY rate_ts, asset_ts, asset_tick_id) AS closing,
           first(pair ORDER BY converted_price DESC, rate_ts, asset_ts, asset_tick_id) AS highest,
           first(pair ORDER BY converted_price, rate_ts, asset_ts, asset_tick_id) AS lowest,
           max(received_at) AS settled_at
    FROM priced_pairs AS pair GROUP BY base, quote, window_start
)
SELECT base, quote, window_start,
       opening.asset_tick_id AS open_asset_tick_id, opening.rate_tick_id AS open_rate_tick_id,
       closing.asset_tick_id AS close_asset_tick_id, closing.rate_tick_id AS close_rate_tick_id,
       highest.asset_tick_id AS max_asset_tick_id, highest.rate_tick_id AS max_rate_tick_id,
       lowest.asset_tick_id AS min_asset_tick_id, lowest.rate_tick_id AS min_rate_tick_id,
       settled_at, (epoch_us(settled_at) - epoch_us(window_start + INTERVAL 10 MINUTES)) / 1e6 AS settle_seconds
FROM setters
