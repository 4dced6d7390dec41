SELECT ts, quote, sum(market_cap) AS total_market_cap, count(*) AS assets FROM last_records WHERE feed = 'asset' GROUP BY ALL
