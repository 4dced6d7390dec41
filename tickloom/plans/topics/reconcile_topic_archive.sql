SELECT base, quote, ts,
       CASE WHEN archive_price IS NULL THEN 'topic_only' WHEN topic_price IS NULL THEN 'archive_only'
            ELSE 'price_differs' END AS finding,
       topic_price, archive_price
FROM (SELECT base, quote, ts, price AS topic_price FROM last_records WHERE feed = 'rate')
FULL JOIN (SELECT base, quote, ts, price AS archive_price FROM priced_ticks WHERE feed = 'rate') USING (base, quote, ts)
WHERE topic_price IS DISTINCT FROM archive_price
  AND ts >= (SELECT timezone('UTC', min(received_at)) FROM rate_records)
  AND ts <= (SELECT timezone('UTC', max(received_at)) FROM rate_ticks)
