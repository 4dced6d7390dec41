WITH assets AS (
    SELECT * FROM listed_quotes WHERE quote = 'PEGX' AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY base, ts ORDER BY response_id DESC, element_no DESC) = 1
),
snapshots AS (
    SELECT response_id, date_trunc('second', timezone('UTC', fetched_at)) AS ts,
           try_cast(CASE WHEN json_valid(body) THEN body ->> '$.result.symbols.PEGXLCU.stats.lastPrice' END
                    AS DECIMAL(30, 15)) * 1000 AS thousandths
    FROM market_responses WHERE http_status = 200
),
rates AS (
    SELECT ts, arg_max(CASE WHEN abs(thousandths) % 2 = 0.5 THEN trunc(thousandths) ELSE round(thousandths) END,
                       response_id)::DOUBLE / 1000 AS price
    FROM snapshots WHERE thousandths IS NOT NULL GROUP BY ts
)
SELECT base, 'LCU' AS quote, time_bucket(INTERVAL 10 MINUTES, r.ts) AS window_start,
       first(a.price * r.price ORDER BY r.ts, a.ts) AS open_price, last(a.price * r.price ORDER BY r.ts, a.ts) AS close_price,
       max(a.price * r.price) AS max_price, min(a.price * r.price) AS min_price, avg(a.price * r.price) AS avg_price
FROM assets a JOIN rates r ON r.ts > a.ts - INTERVAL 30 SECONDS AND r.ts <= a.ts + INTERVAL 30 SECONDS
GROUP BY ALL
