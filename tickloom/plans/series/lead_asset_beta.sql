WITH closes AS (
    SELECT base, quote, date_trunc('minute', ts) AS minute_start, arg_max(price, ts) AS price
    FROM positive_ticks WHERE feed = 'asset' GROUP BY ALL
),
moves AS (
    SELECT c.base, c.quote, c.minute_start, ln(c.price / p.price) AS y
    FROM closes c JOIN closes p ON p.base = c.base AND p.quote = c.quote AND p.minute_start = c.minute_start - INTERVAL 1 MINUTE
),
lagged AS (SELECT minute_start, y AS x, unnest([0, 1, 2, 3]) AS lag_minutes FROM moves WHERE base = 'ORBX' AND quote = 'PEGX')
SELECT base, quote, lag_minutes, count(*) AS matches,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_slope(y, x) END AS beta,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM moves m JOIN lagged l ON m.minute_start = l.minute_start + to_minutes(lag_minutes)
GROUP BY base, quote, lag_minutes HAVING matches >= 20
