SELECT DISTINCT base, quote, ts, price, market_cap FROM record_ticks WHERE feed = 'asset' AND timely
