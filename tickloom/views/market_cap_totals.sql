-- The archive's totals over asset ticks that have a pair.
SELECT ts, quote, sum(market_cap) FILTER (isfinite(market_cap)) AS total_market_cap, count(*) AS assets,
       ts::DATE AS day, list(tick_id ORDER BY tick_id) AS tick_ids
FROM priced_ticks WHERE feed = 'asset' AND tick_id IN (SELECT asset_tick_id FROM priced_pairs)
GROUP BY ts, quote
