-- The records that are ticks with a price.
SELECT feed, record_id, base, quote, price, market_cap, ts, received_at,
       received_at >= ts AND received_at < ts + INTERVAL 10 MINUTES AS timely
FROM decoded_records WHERE base <> '' AND quote <> '' AND ts IS NOT NULL AND price IS NOT NULL
