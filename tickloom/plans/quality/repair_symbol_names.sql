WITH mentions AS (
    SELECT spelling, count(*) AS mentions FROM (SELECT unnest([base, quote]) AS spelling FROM deliveries)
    WHERE trim(spelling, ' ') <> '' GROUP BY spelling
),
spellings AS (
    SELECT spelling, first(spelling) OVER (
        PARTITION BY translate(trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        ORDER BY mentions DESC, spelling
    ) AS usual
    FROM mentions
),
repaired AS (
    SELECT feed, tick_id, ts, d.base AS old_base, d.quote AS old_quote,
           coalesce(b.usual, d.base) AS base, coalesce(q.usual, d.quote) AS quote
    FROM deliveries d LEFT JOIN spellings b ON b.spelling = d.base LEFT JOIN spellings q ON q.spelling = d.quote
)
SELECT *, base || quote AS symbol FROM repaired WHERE base <> old_base OR quote <> old_quote
