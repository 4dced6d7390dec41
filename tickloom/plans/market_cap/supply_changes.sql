SELECT *, lag(day) OVER by_day AS previous_day, lag(supply) OVER by_day AS previous_supply,
       supply / previous_supply AS supply_ratio
FROM (SELECT base, quote, ts::DATE AS day, median(market_cap / price) AS supply FROM capitalised_ticks GROUP BY ALL)
WINDOW by_day AS (PARTITION BY base, quote ORDER BY day)
QUALIFY supply_ratio NOT BETWEEN 0.995 AND 1.005
