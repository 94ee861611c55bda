-- Daily movement of the whole market, from the last usable row of each coin and day.
WITH known AS (
  SELECT coin_id, "timestamp", "timestamp"::DATE AS day, price,
         CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap,
         CASE WHEN NOT isnan(volume) THEN volume END AS volume
  FROM coin_history
  WHERE frequency = 'daily' AND price > 0 AND NOT isnan(price) AND NOT isinf(price)
),
closes AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY coin_id, day ORDER BY "timestamp" DESC, price DESC,
                             market_cap DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
moves AS (
  SELECT c.*, c.price / b.price - 1 AS r
  FROM closes c LEFT JOIN closes b ON b.coin_id = c.coin_id AND b.day = c.day - 1
)
SELECT day, count(*) AS coins, coalesce(sum(market_cap), 0) AS market_cap, coalesce(sum(volume), 0) AS volume,
       count(*) FILTER (WHERE r > 0) AS rising, count(*) FILTER (WHERE r < 0) AS falling, median(r) AS median_return
FROM moves GROUP BY day
