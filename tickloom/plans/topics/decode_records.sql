SELECT feed, record_id, try(decode(msg_key)) AS key_text, symbol, base, quote, price, market_cap, ts, received_at
FROM decoded_records
