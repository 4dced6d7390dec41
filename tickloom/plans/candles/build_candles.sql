SELECT base, quote, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       open_price, close_price, max_price, min_price, avg_price, day
FROM converted_candles
