SELECT quote, date_trunc('hour', fetched_at) AS hour_start,
       count(*) FILTER (age < 60) AS fresh, count(*) FILTER (age >= 60 AND age < 360) AS cached,
       count(*) FILTER (age >= 360) AS stuck, avg(age) AS avg_age_seconds, max(age) AS max_age_seconds
FROM (SELECT *, (epoch_us(fetched_at) - epoch_us(ts)) / 1e6 AS age FROM listed_quotes)
GROUP BY ALL
