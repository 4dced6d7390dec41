WITH ticks AS (
    SELECT *, row_number() OVER (PARTITION BY base, quote ORDER BY ts) AS place FROM positive_ticks WHERE feed = 'asset'
),
anchors AS (
    SELECT base, quote, unnest(list_reduce(
        list([{'place': place, 'ts': ts, 'price': price}] ORDER BY ts),
        lambda kept, tick: CASE WHEN tick[1].price / kept[-1].price BETWEEN 0.99 AND 1.01 THEN kept ELSE kept || tick END
    ), recursive := true)
    FROM ticks GROUP BY base, quote
)
SELECT base, quote, row_number() OVER along - 1 AS bar_no, lag(ts) OVER along AS open_ts, lag(price) OVER along AS open_price,
       ts AS close_ts, price AS close_price, place - lag(place) OVER along AS ticks
FROM anchors WINDOW along AS (PARTITION BY base, quote ORDER BY ts) QUALIFY bar_no > 0
