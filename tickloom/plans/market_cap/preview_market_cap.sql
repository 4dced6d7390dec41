SELECT row_number() OVER (ORDER BY ts, quote)::INT AS place, ts, quote, total_market_cap, day
FROM market_cap_totals QUALIFY place <= 5
