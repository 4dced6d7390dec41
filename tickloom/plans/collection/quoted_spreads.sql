WITH answers AS (SELECT DISTINCT * FROM market_responses WHERE http_status = 200 AND json_valid(body)),
books AS (
    SELECT entry ->> '$.baseAsset' AS base, entry ->> '$.quoteAsset' AS quote, timezone('UTC', fetched_at) AS ts,
           try_cast(entry ->> '$.stats.bidPrice' AS DOUBLE) AS bid,
           try_cast(entry ->> '$.stats.askPrice' AS DOUBLE) AS ask,
           try_cast(entry ->> '$.stats.lastPrice' AS DOUBLE) AS price,
           CASE WHEN bid > 0 AND ask >= bid AND isfinite(ask) THEN (ask - bid) / ((ask + bid) / 2) END AS spread
    FROM (SELECT fetched_at, unnest(body -> '$.result.symbols.*') AS entry FROM answers)
)
SELECT base, quote, date_trunc('hour', ts) AS hour_start, count(*) AS snapshots, count(spread) AS quoted,
       count(spread) FILTER (price < bid OR price > ask) AS off_market,
       avg(spread) AS avg_spread, max(spread) AS max_spread
FROM books WHERE base <> '' AND quote <> '' AND isfinite(price) GROUP BY ALL
