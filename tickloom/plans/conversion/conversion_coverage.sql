WITH counted AS (
    SELECT t.tick_id, t.quote, t.ts, count(p.rate_tick_id) AS partners
    FROM priced_ticks t LEFT JOIN priced_pairs p ON p.asset_tick_id = t.tick_id
    WHERE t.feed = 'asset' GROUP BY ALL
)
SELECT quote, date_trunc('hour', ts) AS hour_start, count(*) AS ticks, count(*) FILTER (partners = 0) AS unpaired,
       count(*) FILTER (partners = 1) AS paired_once, count(*) FILTER (partners > 1) AS paired_often,
       sum(partners)::BIGINT AS pairs
FROM counted GROUP BY ALL
