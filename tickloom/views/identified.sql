-- Deliveries with a base, a quote and a time.
SELECT * FROM deliveries WHERE base <> '' AND quote <> '' AND ts IS NOT NULL
