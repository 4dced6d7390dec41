SELECT ts, quote, total_market_cap, assets, day FROM market_cap_totals
