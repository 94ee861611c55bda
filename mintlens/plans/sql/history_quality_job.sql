-- Defects of each stored price series.
WITH pts AS (SELECT DISTINCT * FROM coin_history),
totals AS (SELECT coin_id, frequency, count(*) AS "rows" FROM coin_history GROUP BY ALL),
counted AS (SELECT coin_id, frequency, "timestamp", count(*) AS n FROM pts GROUP BY ALL),
times AS (
  SELECT *,
         "timestamp" - lag("timestamp") OVER (PARTITION BY coin_id, frequency ORDER BY "timestamp") AS apart,
         CASE frequency WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'hourly' THEN INTERVAL 1 HOUR
                        WHEN 'minute' THEN INTERVAL 5 MINUTE END AS step
  FROM counted
),
shape AS (
  SELECT coin_id, frequency, count(*) FILTER (WHERE n > 1) AS conflicting_times,
         CASE WHEN frequency IN ('daily', 'hourly', 'minute') THEN count(*) FILTER (WHERE apart >= 2 * step) END AS gaps,
         min("timestamp") AS first_at, max("timestamp") AS last_at
  FROM times GROUP BY coin_id, frequency
),
defects AS (
  SELECT coin_id, frequency, count(*) AS n,
         count(*) FILTER (WHERE price IS NULL OR isnan(price) OR isinf(price) OR price <= 0) AS bad_prices,
         count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS missing_volumes,
         count(*) FILTER (WHERE market_cap = 0) AS zero_caps
  FROM pts GROUP BY ALL
)
SELECT coin_id, frequency, "rows", "rows" - n AS repeats, bad_prices, missing_volumes, zero_caps, conflicting_times,
       gaps, first_at, last_at
FROM totals JOIN defects USING (coin_id, frequency) JOIN shape USING (coin_id, frequency)
