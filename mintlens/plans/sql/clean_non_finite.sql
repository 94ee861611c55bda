-- Raw early features with NaN and infinities replaced by 0.0 (NULL kept).
WITH pts AS (SELECT DISTINCT * FROM coin_history),
seq AS (
  SELECT *,
         row_number() OVER w AS position,
         lag(price) OVER w AS prev_price,
         max(coalesce(price, 'NaN'::DOUBLE)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM pts
  WINDOW w AS (PARTITION BY coin_id, frequency
               ORDER BY "timestamp", price ASC NULLS FIRST, market_cap ASC NULLS FIRST,
                        volume ASC NULLS FIRST, fetched_at)
),
r AS (
  SELECT *, (price - prev_price) / prev_price AS sr,
         CASE WHEN position >= 2 THEN ln(price) - ln(prev_price) END AS lr,
         (price IS NULL OR isnan(price) OR price <= 0) AS nonpos
  FROM seq WHERE position <= 3
),
raw AS (
SELECT coin_id, frequency,
       (max(CASE WHEN position = 3 THEN coalesce(price, 'NaN'::DOUBLE) END)
         - max(CASE WHEN position = 1 THEN coalesce(price, 'NaN'::DOUBLE) END))
         / max(CASE WHEN position = 1 THEN coalesce(price, 'NaN'::DOUBLE) END) AS early_return,
       CASE WHEN bool_or(nonpos) THEN 'NaN'::DOUBLE ELSE stddev_pop(lr) END AS early_volatility,
       (max(CASE WHEN position = 3 THEN coalesce(market_cap, 'NaN'::DOUBLE) END)
         - max(CASE WHEN position = 1 THEN coalesce(market_cap, 'NaN'::DOUBLE) END))
         / max(CASE WHEN position = 1 THEN coalesce(market_cap, 'NaN'::DOUBLE) END) AS marketcap_growth,
       avg(coalesce(volume, 'NaN'::DOUBLE)) AS avg_volume,
       count(*) FILTER (WHERE position >= 2 AND sr > 0 AND NOT isnan(sr)) AS positive_days
FROM r GROUP BY coin_id, frequency HAVING count(*) >= 3
)
SELECT coin_id, frequency,
       CASE WHEN isnan(early_return) OR isinf(early_return) THEN 0.0 ELSE early_return END AS early_return,
       CASE WHEN isnan(early_volatility) OR isinf(early_volatility) THEN 0.0 ELSE early_volatility END AS early_volatility,
       CASE WHEN isnan(marketcap_growth) OR isinf(marketcap_growth) THEN 0.0 ELSE marketcap_growth END AS marketcap_growth,
       CASE WHEN isnan(avg_volume) OR isinf(avg_volume) THEN 0.0 ELSE avg_volume END AS avg_volume,
       positive_days
FROM raw
