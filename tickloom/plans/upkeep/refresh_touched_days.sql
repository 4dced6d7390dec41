SELECT *, day IN (SELECT day FROM priced_pairs WHERE received_at >= TIMESTAMP '2024-03-01') AS refreshed
FROM converted_candles
